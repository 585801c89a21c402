"""Data quality checks for manifest requests that would fail or distort the nightly job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when

from playtally.functions.ids import is_non_empty, strip_prefix
from playtally.functions.numbers import parse_segment_length
from playtally.functions.times import event_day
from playtally.operators.catalog import route_content


def with_fault_reasons(manifests: DataFrame, routes: DataFrame) -> DataFrame:
    """Add a ``reasons`` array listing each row's failed checks. It is empty for valid rows."""
    routed = route_content(
        manifests.withColumn("content_id", strip_prefix("content_raw")), routes
    )
    checks = {
        "no_manifest_id": ~is_non_empty("manifest_id"),
        "no_day": event_day().isNull(),
        "no_client": ~is_non_empty(strip_prefix("client_raw")),
        "no_content": ~is_non_empty("content_id"),
        "unroutable": is_non_empty("content_id") & col("bucket").isNull(),
        "bad_length": coalesce(parse_segment_length(), lit(0)) <= 0,
    }
    reasons = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return routed.select(*manifests.columns, reasons.alias("reasons"))
