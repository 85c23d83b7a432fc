"""Parse raw audit log lines into typed events and per-run summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.parsing import parse_timestamp, strip_whitespace

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
KNOWN_KEYS_SCHEMA = "timestamp variant, event variant, status variant, records variant"


def parse_events(log_lines: DataFrame) -> DataFrame:
    """Parse each distinct, non-blank log line into an event row. All parsed fields are null for malformed lines.

    A line is well formed if it is a single JSON object with a string `event` and a `timestamp` with a UTC offset.
    """
    text = F.col("line_text")
    lines_df = (
        log_lines.filter(strip_whitespace(text) != "")
        .select("log_id", "line_no", text)
        .distinct()
    )
    # Spark stops parsing after the first JSON value. To detect trailing content, parse `[line, marker]` with a
    # marker that the line cannot contain, and check that the marker directly follows the object.
    marker = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(F.lit("["), text, F.lit(',{"'), marker, F.lit('":0}]'))
    json_df = lines_df.withColumns(
        {
            "marker": marker,
            "objects": F.from_json(
                wrapped_json, "array<map<string,string>>", STRICT_JSON_OPTIONS
            ),
            "known": F.from_json(text, KNOWN_KEYS_SCHEMA, STRICT_JSON_OPTIONS),
        }
    )
    context_keys_sql = (
        "array_except(map_keys(get(objects, 0)), array('timestamp', 'event'))"
    )
    parsed_df = json_df.selectExpr(
        "log_id",
        "line_no",
        f"{_typed_field_sql('timestamp', 'STRING')} AS logged_at",
        f"if(map_contains_key(get(objects, 1), marker), {_typed_field_sql('event', 'STRING')}, NULL) AS event",
        f"{_typed_field_sql('status', 'STRING')} AS status",
        f"{_typed_field_sql('records', 'BIGINT')} AS records",
        f"array_join(sort_array({context_keys_sql}), ',') AS context_keys",
    )
    typed_df = parsed_df.withColumn("logged_at", parse_timestamp(F.col("logged_at")))
    is_well_formed = F.col("logged_at").isNotNull() & F.col("event").isNotNull()
    event_cols = (
        F.when(is_well_formed, F.col(name)).alias(name)
        for name in parsed_df.columns[2:]
    )
    return typed_df.select(
        "log_id", "line_no", is_well_formed.alias("well_formed"), *event_cols
    )


def summarise_runs(events: DataFrame) -> DataFrame:
    """Summarise the run outcome, duration and retry count for each log with at least one well-formed event."""
    event_stats_df = events.groupBy("log_id", "event").agg(
        F.count("*").alias("lines"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
        F.max("line_no").alias("last_line"),
        F.max_by("records", "line_no").alias("last_records"),
        F.max_by(F.col("status") == "FAIL", "line_no").alias("last_failed"),
    )
    agg_exprs = (
        "sum(if(event IS NULL, 0, lines)) AS event_count",
        "sum(if(event IS NULL, lines, 0)) AS damaged_lines",
        "sum(if(event IS NULL, 0, lines - 1)) AS retries",
        "min(first_at) AS started_at",
        "(unix_micros(max(last_at)) - unix_micros(min(first_at))) DIV 1000000 AS duration_s",
        "max_by(event, last_line) FILTER (WHERE event IS NOT NULL) AS last_event",
        "max(last_records) FILTER (WHERE event = 'CLEANING_COMPLETED') AS cleaned_records",
        """CASE WHEN bool_or(event = 'OUTPUT_CREATED') THEN 'published'
                WHEN bool_or(event = 'VALIDATION_COMPLETED' AND last_failed) THEN 'failed_validation'
                ELSE 'incomplete' END AS outcome""",
    )
    return (
        event_stats_df.groupBy("log_id")
        .agg(*map(F.expr, agg_exprs))
        .filter("event_count > 0")
    )


def _typed_field_sql(key: str, data_type: str) -> str:
    """Build SQL that extracts a known key's value, or NULL if its JSON type does not match `data_type`."""
    return f"if(schema_of_variant(known.{key}) = '{data_type}', try_cast(known.{key} AS {data_type}), NULL)"
