"""Control totals, spend aggregations and amount outlier detection for stored transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillgate.operators import amounts, spend
from tillgate.queries import sql_parts as sql
from tillgate.sources.tables import read_table, read_tables


def merchant_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily control totals per merchant, by payment channel, with a month-to-date sum."""
    return spend.compute_daily_totals(
        read_table(spark, data_dir, "stored_transactions")
    )


MERCHANT_DAILY_TOTALS_SQL = f"""
SELECT *, sum(sale_amount) OVER (PARTITION BY merchant_id, last_day(sale_day) ORDER BY sale_day) AS month_to_date
FROM (
    SELECT merchant_id, CAST(date AS DATE) AS sale_day, count(*) AS row_count, count(errors) AS error_rows,
        count(sale) AS sale_count, coalesce(sum(sale), 0) AS sale_amount,
        coalesce(sum(sale) FILTER (channel = 'chip'), 0) AS chip_amount,
        coalesce(sum(sale) FILTER (channel = 'swipe'), 0) AS swipe_amount,
        coalesce(sum(sale) FILTER (channel = 'online'), 0) AS online_amount,
        coalesce(sum(sale) FILTER (channel NOT IN ('chip', 'swipe', 'online')), 0) AS other_amount
    FROM (
        SELECT DISTINCT *, CASE WHEN {sql.IS_SALE} THEN amount END AS sale,
            coalesce(lower(trim(use_chip, ' ')), '') AS channel
        FROM stored_transactions
    )
    GROUP BY 1, 2
)
"""


def category_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend per category, with its share of the monthly total and the previous month's spend."""
    return spend.compute_monthly_category_spend(
        *read_tables(spark, data_dir, "stored_transactions", "mcc_codes")
    )


CATEGORY_MONTHLY_SPEND_SQL = f"""
WITH months AS (
    SELECT mcc_code AS mcc, CAST(date_trunc('month', date) AS DATE) AS month, description,
        count(*) AS sale_count, sum(amount) AS sale_amount, count(DISTINCT client_id) AS clients
    FROM {sql.SALES} LEFT JOIN mcc_codes ON mcc = mcc_code GROUP BY 1, 2, 3
)
SELECT m.*, m.sale_amount / sum(m.sale_amount) OVER (PARTITION BY m.month) AS month_share,
    p.sale_amount AS previous_amount
FROM months m LEFT JOIN months p ON p.mcc IS NOT DISTINCT FROM m.mcc AND p.month + INTERVAL 1 MONTH = m.month
"""


def top_merchants_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by sales in each state and online."""
    return spend.get_top_merchants(
        *read_tables(spark, data_dir, "stored_transactions", "merchant_info")
    )


TOP_MERCHANTS_BY_STATE_SQL = f"""
SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY sale_amount DESC, merchant_id) AS INT) AS state_rank,
    merchant_id, merchant_name, sale_count, sale_amount
FROM (
    SELECT CASE WHEN trim(merchant_state, ' ') <> '' THEN upper(trim(merchant_state, ' '))
                WHEN merchant_city = 'ONLINE' THEN 'ONLINE' END AS state,
        merchant_id, count(*) AS sale_count, round(sum(amount), 2) AS sale_amount
    FROM {sql.SALES} WHERE merchant_id IS NOT NULL GROUP BY 1, 2
)
LEFT JOIN {sql.MERCHANTS} USING (merchant_id) WHERE state IS NOT NULL QUALIFY state_rank <= 10
"""


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each payment error per merchant."""
    return spend.count_errors_by_merchant(
        read_table(spark, data_dir, "stored_transactions")
    )


ERROR_BREAKDOWN_SQL = """
WITH listed AS (
    SELECT merchant_id, card_id, count(*) OVER (PARTITION BY merchant_id) AS all_rows,
        list_distinct(list_transform(string_split(errors, ','), lambda x: nullif(lower(trim(x, ' ')), ''))) AS names
    FROM (SELECT DISTINCT * FROM stored_transactions)
)
SELECT merchant_id, error_name, count(*) AS error_rows, count(*) FILTER (len(names) = 1) AS sole_rows,
    count(DISTINCT card_id) AS cards, count(*) / max(all_rows) AS error_rate
FROM (SELECT *, unnest(names) AS error_name FROM listed) GROUP BY merchant_id, error_name
"""


def client_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spend profile for each client across all merchants."""
    return spend.build_client_profiles(
        read_table(spark, data_dir, "stored_transactions")
    )


CLIENT_SPEND_PROFILE_SQL = f"""
SELECT client_id, count(*) AS sale_count, sum(amount) AS sale_amount, median(amount) AS median_amount,
    min(date) AS first_sale, max(date) AS last_sale,
    CAST((SELECT CAST(max(date) AS DATE) FROM stored_transactions) - CAST(max(date) AS DATE) AS INTEGER) AS idle_days,
    count(DISTINCT card_id) AS cards, count(DISTINCT merchant_id) AS merchants,
    first(mcc ORDER BY mcc_sales DESC, mcc) AS top_mcc
FROM (SELECT *, count(mcc) OVER (PARTITION BY client_id, mcc) AS mcc_sales FROM {sql.SALES}) GROUP BY client_id
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored amounts far above their merchant's median, such as those with a misplaced decimal point."""
    return amounts.find_outliers(read_table(spark, data_dir, "stored_transactions"))


AMOUNT_OUTLIERS_SQL = f"""
WITH sold AS (SELECT *, round(amount * 100) AS cents FROM {sql.SALES}),
middles AS (
    SELECT merchant_id, list_sort(list(cents))[(count(*) + 1) // 2] AS middle
    FROM sold GROUP BY merchant_id HAVING count(*) >= 20
), spreads AS (
    SELECT merchant_id, middle, list_sort(list(abs(cents - middle)))[(count(*) + 1) // 2] AS spread
    FROM sold JOIN middles USING (merchant_id) GROUP BY merchant_id, middle
)
SELECT id, date, merchant_id, amount, middle / 100 AS median_amount, spread / 100 AS deviation
FROM sold JOIN spreads USING (merchant_id) WHERE spread > 0 AND cents - middle > 20 * spread
"""


def clipped_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected amount range for each category by sigma clipping until convergence."""
    return amounts.compute_sigma_clipped_limits(
        read_table(spark, data_dir, "stored_transactions")
    )


CLIPPED_AMOUNT_LIMITS_SQL = f"""
WITH RECURSIVE passes (mcc, sale_count, kept) AS (
    SELECT mcc, count(*), list(ln(amount)) FROM {sql.SALES} WHERE mcc IS NOT NULL GROUP BY mcc
    UNION
    SELECT mcc, sale_count, list_filter(kept, lambda x: abs(x - mean) <= 3 * deviation + 1e-12)
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes)
)
SELECT mcc, sale_count, len(kept) AS kept_count, exp(list_avg(kept) - 3 * list_stddev_pop(kept)) AS low_limit,
    exp(list_avg(kept) + 3 * list_stddev_pop(kept)) AS high_limit
FROM passes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY len(kept)) = 1
"""
