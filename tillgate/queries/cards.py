"""Card usage patterns in the stored transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillgate.operators import cards
from tillgate.queries import sql_parts as sql
from tillgate.sources.tables import read_table


def card_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps at which a card had five or more transactions in the trailing hour."""
    return cards.velocity_alerts(read_table(spark, data_dir, "stored_transactions"))


CARD_VELOCITY_ALERTS_SQL = f"""
WITH used AS (SELECT DISTINCT * FROM stored_transactions WHERE {sql.HAS_CARD})
SELECT m.card_id, m.date, count(*) AS uses, count(DISTINCT merchant_id) AS merchants,
    sum({sql.POSITIVE_AMOUNT}) AS span_amount
FROM (SELECT DISTINCT card_id, date FROM used) m
JOIN used u ON u.card_id = m.card_id AND u.date BETWEEN m.date - INTERVAL 1 HOUR AND m.date
GROUP BY m.card_id, m.date HAVING count(*) >= 5
"""


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges with the same card, merchant and amount but different ids within two minutes of each other."""
    return cards.repeated_charges(read_table(spark, data_dir, "stored_transactions"))


DOUBLE_CHARGES_SQL = f"""
SELECT *, lag(id) OVER same AS previous_id, epoch(date - lag(date) OVER same) AS gap_seconds
FROM (
    SELECT card_id, merchant_id, amount, id, min(date) AS date FROM {sql.SALES}
    WHERE id IS NOT NULL AND merchant_id IS NOT NULL AND {sql.HAS_CARD} GROUP BY ALL
)
WINDOW same AS (PARTITION BY card_id, merchant_id, amount ORDER BY date, id) QUALIFY gap_seconds <= 120
"""


def card_state_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with card-present transactions in two different states within an hour."""
    return cards.state_hops(read_table(spark, data_dir, "stored_transactions"))


CARD_STATE_HOPS_SQL = f"""
SELECT *, lag(state) OVER card AS previous_state, lag(date) OVER card AS previous_date
FROM (
    SELECT DISTINCT card_id, date, upper(trim(merchant_state, ' ')) AS state FROM stored_transactions
    WHERE lower(trim(use_chip, ' ')) IN ('chip', 'swipe') AND state <> '' AND {sql.HAS_CARD}
)
WINDOW card AS (PARTITION BY card_id ORDER BY date, state)
QUALIFY state <> previous_state AND date <= previous_date + INTERVAL 1 HOUR
"""


def declined_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each declined payment was successfully retried at the same merchant within an hour."""
    return cards.retry_outcomes(read_table(spark, data_dir, "stored_transactions"))


DECLINED_RETRY_OUTCOMES_SQL = f"""
SELECT d.*, s.date IS NOT NULL AS recovered, s.date AS retry_date, s.amount AS retry_amount
FROM (
    SELECT DISTINCT card_id, merchant_id, date FROM stored_transactions
    WHERE errors IS NOT NULL AND merchant_id IS NOT NULL AND {sql.HAS_CARD}
) d
LEFT JOIN {sql.SALES} s
    ON s.card_id = d.card_id AND s.merchant_id = d.merchant_id
    AND s.date > d.date AND s.date <= d.date + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY d.card_id, d.merchant_id, d.date ORDER BY s.date, s.amount) = 1
"""


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions: consecutive monthly charges with the same card, merchant and amount."""
    return cards.find_subscriptions(read_table(spark, data_dir, "stored_transactions"))


RECURRING_CHARGES_SQL = f"""
WITH days AS (
    SELECT DISTINCT card_id, merchant_id, amount, CAST(date AS DATE) AS charged_on
    FROM {sql.SALES} WHERE merchant_id IS NOT NULL AND {sql.HAS_CARD}
), gaps AS (
    SELECT *, charged_on - lag(charged_on) OVER (PARTITION BY card_id, merchant_id, amount ORDER BY charged_on) AS gap
    FROM days
), runs AS (
    SELECT *, count(*) FILTER (gap NOT BETWEEN 27 AND 33)
        OVER (PARTITION BY card_id, merchant_id, amount ORDER BY charged_on) AS run
    FROM gaps
)
SELECT card_id, merchant_id, amount, min(charged_on) AS first_day, max(charged_on) AS last_day, count(*) AS charges
FROM runs GROUP BY card_id, merchant_id, amount, run HAVING count(*) >= 3
"""


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into connected components linked by shared cards."""
    return cards.group_clients_by_shared_cards(
        read_table(spark, data_dir, "stored_transactions")
    )


LINKED_CLIENT_GROUPS_SQL = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT client_id, card_id FROM stored_transactions WHERE trim(client_id, ' ') <> '' AND {sql.HAS_CARD}
), links AS (
    SELECT DISTINCT a.client_id, b.client_id AS other FROM held a JOIN held b USING (card_id)
), reach (client_id, origin) AS (
    SELECT DISTINCT client_id, client_id FROM held
    UNION SELECT other, origin FROM reach JOIN links USING (client_id) WHERE origin < other
), labelled AS (SELECT client_id, min(origin) AS group_id FROM reach GROUP BY client_id)
SELECT * FROM labelled JOIN (
    SELECT group_id, count(DISTINCT client_id) AS group_clients, count(DISTINCT card_id) AS group_cards
    FROM labelled JOIN held USING (client_id) GROUP BY group_id
) USING (group_id)
"""
