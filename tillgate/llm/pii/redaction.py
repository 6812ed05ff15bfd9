"""Select and redact PII spans in a single projection, with no shuffle or Python UDFs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillgate.llm.pii.candidates import build_candidates_sql
from tillgate.llm.pii.model import SpanModel
from tillgate.llm.sql import let, prefix_scan


def _running_max_end_sql(spans: str) -> str:
    """Build SQL for the maximum end offset before each span, then the overall maximum. Spans must be sorted by start."""
    return prefix_scan(
        f"array(0) || transform({spans}, span -> span.end)", "greatest(x, y)"
    )


def _selected_spans_sql(model: SpanModel) -> str:
    scored_span = let(
        """struct(span.start AS start, -span.end AS longest, NOT span.certain AS doubtful, -chance AS likeliest,
            span.kind AS kind, span.end AS end, chance AS probability)""",
        f="span.features",
        chance=f"if(span.certain, 1D, {model.probability()})",
    )
    is_accepted = (
        f"NOT span.doubtful OR span.probability >= {model.threshold('span.kind')}"
    )
    output_span = """struct(span.kind AS kind, span.start AS start, span.end AS end,
        NOT span.doubtful AS certain, span.probability AS probability)"""
    return let(
        f"transform(filter(passed, (span, i) -> NOT span.doubtful OR span.end > covered[i]), span -> {output_span})",
        passed=f"sort_array(filter(transform({build_candidates_sql()}, span -> {scored_span}), span -> {is_accepted}))",
        covered=_running_max_end_sql("passed"),
    )


def _substring_sql(start: str, end: str) -> str:
    """Build SQL for a substring of the text, using UTF-32 for constant-time indexing.

    The prepended byte-order mark stops the decoder from stripping one that belongs to the text.
    """
    return f"decode(X'0000FEFF' || substr(wide, 4 * ({start} + 1) + 1, 4 * ({end} - {start})), 'UTF-32')"


def _redacted_text_sql(spans: str) -> str:
    segment = f"{_substring_sql('covered[i]', 'span.start')} || '[' || upper(span.kind) || ']'"
    segments = (
        f"transform(spans, (span, i) -> if(span.end > covered[i], {segment}, ''))"
    )
    suffix = _substring_sql("element_at(covered, -1)", "length(text)")
    redacted = let(
        f"array_join({segments}, '') || {suffix}",
        covered=_running_max_end_sql("spans"),
        wide="encode(' ' || text, 'UTF-32')",
    )
    return let(f"if(size(spans) = 0, text, {redacted})", spans=spans)


def find_personal_data(
    documents: DataFrame, model: SpanModel | None = None
) -> DataFrame:
    """Add a ``pii`` column with the PII spans detected in ``text``, sorted by start offset.

    A span has a ``kind``, ``start`` and ``end`` (code points, end exclusive), ``certain`` and ``probability``. Valid
    email addresses, IPv4 addresses, card numbers and international phone numbers are marked ``certain`` and always
    kept, even if they overlap. Any other candidate must meet its kind's threshold and is dropped if a selected span
    contains it. Among candidates with identical offsets, the one with the highest probability is kept.

    Null or empty text has no spans. Rows are processed independently, so duplicates and null ids need no special
    handling. An existing ``pii`` column is overwritten; other columns are preserved. Empty input gives empty output.
    """
    return documents.withColumn(
        "pii", expr(_selected_spans_sql(model or SpanModel.load()))
    )


def redact(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a tag for its kind, such as ``[EMAIL]``.

    Overlapping spans are redacted together. All other text, null values and other columns are left unchanged.
    """
    return documents.withColumn(
        "text", expr(_redacted_text_sql(_selected_spans_sql(model or SpanModel.load())))
    )
