"""Binding CSV lines to their file's header and validating them against a contract.

The whole path is column expressions over a DataFrame of lines, so a file is validated by
every task that holds some of its lines, with no per-row Python:

  file versions --header check--> usable files (one row per object version, small)
  lines --join usable files--> fields --contract checks--> error text --> valid | rejected

The file table is joined to the lines by broadcast once its size is proven small, so the
lines are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.casting import can_fail, parse_as
from landfall.functions.text import record_text, strip_bom
from landfall.operators.contracts import Contract, FieldSpec
from landfall.operators.joins import broadcast_if_bounded

# One CSV field: a quoted field running to its closing quote (commas and doubled quotes
# inside), or any run of non-comma characters. Each field starts at the line start or just
# after a comma and ends just before a comma or at the line end. Possessive quantifiers keep
# the matcher iterative on long fields.
FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+(?=,|\z))'

# Failure reasons, and the separator between failures in a line's error text.
MISSING = "missing"
BAD_TYPE = "bad_type"
FIELD_COUNT = "field_count"
ERROR_SEPARATOR = "; "

# A whole field that is properly quoted.
QUOTED_PATTERN = r'^"(?:[^"]++|"")*+"\z'


def split_fields(line: Column) -> Column:
    """Fields of a CSV line, quotes honoured: enclosing quotes removed, "" read as ".

    A blank line has one empty field. Nothing else is trimmed or changed. A line without a
    double quote is a plain split on commas; only lines holding a quote take the
    quote-aware pattern.
    """
    quoted = unquote(F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def unquote(fields: Column) -> Column:
    """Remove the enclosing quotes of quoted fields and read "" inside them as "."""
    return F.transform(
        fields,
        lambda f: F.when(
            f.rlike(QUOTED_PATTERN),
            F.regexp_replace(F.regexp_extract(f, r'(?s)^"(.*)"\z', 1), '""', '"'),
        ).otherwise(f),
    )


def header_names(header_line: Column) -> Column:
    """Names of a header line, split on commas after removing one byte-order mark."""
    return F.split(strip_bom(header_line), ",", -1)


def file_headers(lines: DataFrame, routes: DataFrame, specs: DataFrame) -> DataFrame:
    """Per file version with a contract: header names and how they differ from it.

    ``routes`` is the output of routing (one row per path); ``specs`` holds each contract's
    field names and specs. Lists are empty, never null.
    """
    heads = lines.filter(F.col("line_no") == 1).select(
        "file_path", "generation", strip_bom(F.col("line")).alias("header_line")
    )
    routed = routes.filter(F.col("contract").isNotNull())
    # Both sides hold one row per file, so a plain join (or adaptive execution's runtime
    # broadcast) costs little at any scale; the lines themselves never meet this join.
    files = heads.join(routed, "file_path").join(
        F.broadcast(specs), "contract"
    )
    header = F.split(F.col("header_line"), ",", -1)
    fields = F.col("contract_fields")
    files = files.withColumn("header", header)
    undeclared = F.array_distinct(
        F.filter(F.col("header"), lambda x: ~F.array_contains(fields, x))
    )
    repeated = F.filter(
        F.array_distinct(F.col("header")),
        lambda x: F.size(F.filter(F.col("header"), lambda y: y == x)) > 1,
    )
    missing = F.filter(fields, lambda x: ~F.array_contains(F.col("header"), x))
    return files.select(
        "file_path",
        "generation",
        "header",
        undeclared.alias("undeclared"),
        repeated.alias("repeated"),
        missing.alias("missing"),
        ((F.size(undeclared) == 0) & (F.size(repeated) == 0)).alias("usable"),
        "header_line",
        "dataset",
        "table",
        "mapped",
        "stem",
        "contract",
        "specs",
    )


def spread_over_cores(df: DataFrame) -> DataFrame:
    """``df`` spread over at least as many partitions as the cluster has cores.

    Splitting and checking lines is CPU work. A large landing area is read as thousands of
    splits and is left alone; a small one can arrive as a single Parquet row group, which
    would leave every check to one task, so it is dealt round-robin across the cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines after line 1 of the given file versions, except copies of the header."""
    side = broadcast_if_bounded(files)
    body = spread_over_cores(lines.filter(F.col("line_no") > 1))
    joined = body.join(side, ["file_path", "generation"])
    return joined.filter(F.col("line") != F.col("header_line"))


def slot_positions(contracts: dict[str, Contract]) -> list[Column]:
    """Per file: where each field of its contract sits in its header.

    Slot j holds the 0-based header position of the j-th contract field (negative when the
    header lacks the name). Computed once per file version, on the small side of the join,
    so a line only indexes its field array.
    """
    width = max((len(c.fields) for c in contracts.values()), default=0)
    slots = []
    for j in range(width):
        position = None
        for name in sorted(contracts):
            fields = contracts[name].fields
            if j >= len(fields):
                continue
            found = F.array_position(F.col("header"), F.lit(fields[j].name)).cast("int") - 1
            cond = F.col("contract") == F.lit(name)
            position = F.when(cond, found) if position is None else position.when(cond, found)
        slots.append(position.alias(slot_position(j)))
    return slots


def slot_position(j: int) -> str:
    return f"_pos{j}"


def slot_value(j: int) -> str:
    return f"_value{j}"


def field_failure(spec: FieldSpec, value: Column) -> Column | None:
    """'name: missing' for a required null, 'name: bad_type' for a value not of its type."""
    failure = None
    if spec.required:
        failure = F.when(value.isNull(), F.lit(f"{spec.name}: {MISSING}"))
    if can_fail(spec.type):
        bad = value.isNotNull() & parse_as(value, spec.type).isNull()
        failure = (F.when if failure is None else failure.when)(bad, F.lit(f"{spec.name}: {BAD_TYPE}"))
    return failure


def slot_failure(contracts: dict[str, Contract], j: int) -> Column | None:
    """The failure of slot j under the line's contract, or null."""
    failure = None
    for name in sorted(contracts):
        fields = contracts[name].fields
        if j >= len(fields):
            continue
        check = field_failure(fields[j], F.col(slot_value(j)))
        if check is None:
            continue
        cond = F.col("contract") == F.lit(name)
        failure = F.when(cond, check) if failure is None else failure.when(cond, check)
    return failure


def annotate(lines: DataFrame, files: DataFrame, contracts: dict[str, Contract]) -> DataFrame:
    """Bind and validate the data lines of ``files`` (rows of ``file_headers``).

    Adds ``fields``, ``field_count``, ``count_ok``, ``error`` and ``valid``, plus one value
    column per contract slot. ``raw_row`` is what the quarantine log keeps of a rejected line:
    the text of its named fields, or the line itself where they can't be told apart. A wrong field count is the line's only failure; otherwise each
    contract field in order may fail as missing (required and null: empty or absent from the
    header) or bad_type (non-null and not of its type). Lines of unusable files are counted
    but not bound: their fields, error and valid flag are null.

    Each step is its own projection over the previous one, so every field value is computed
    once per line and the checks that read it several times share it.
    """
    width = max((len(c.fields) for c in contracts.values()), default=0)
    files = files.select("*", F.size("header").alias("_header_size"), *slot_positions(contracts))
    rows = data_lines(lines, files)
    rows = rows.withColumn("fields", F.when(F.col("usable"), split_fields(F.col("line"))))
    rows = rows.select(
        "*",
        F.size("fields").cast("int").alias("field_count"),
        *[
            F.nullif(F.get(F.col("fields"), F.col(slot_position(j))), F.lit("")).alias(slot_value(j))
            for j in range(width)
        ],
    ).withColumn("field_count", F.when(F.col("usable"), F.col("field_count")))
    rows = rows.withColumn("count_ok", F.col("field_count") == F.col("_header_size"))

    failures = [f for f in (slot_failure(contracts, j) for j in range(width)) if f is not None]
    checks = F.concat_ws(ERROR_SEPARATOR, *failures) if failures else F.lit("")
    count_error = F.format_string(
        f"{FIELD_COUNT}: %d fields for %d header names", F.col("field_count"), F.col("_header_size")
    )
    error = F.when(F.col("usable"), F.when(F.col("count_ok"), checks).otherwise(count_error))
    rows = rows.withColumn("error", error).withColumn("valid", F.col("error") == F.lit(""))
    record = F.when(F.col("count_ok"), record_text(F.col("header"), F.col("fields"))).otherwise(F.col("line"))
    return rows.withColumn("raw_row", F.when(~F.col("valid"), record))


def outcome_columns(annotated: DataFrame) -> DataFrame:
    """What loads, rejects and counts read from ``annotate``: binding arrays dropped.

    Worth applying before persisting, since the file-side arrays repeat on every line.
    """
    slots = [c for c in annotated.columns if c.startswith("_value")]
    return annotated.select(
        "file_path", "generation", "line_no", "line", "stem", "dataset", "table", "contract", "usable",
        "field_count", "count_ok", "error", "valid", "raw_row", *slots,
    )


def keep_rows(annotated: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """``columns`` of the rows where ``condition`` holds, evaluated after the checks.

    A plain filter on a computed flag would be pushed below the projections that compute
    it, re-evaluating the split and every check in the filter; a generator of zero or one
    row per line keeps each computed once.
    """
    return annotated.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def failures_of(rejected: DataFrame) -> DataFrame:
    """One row per failure of each rejected line: (field, reason).

    A wrong field count is a single failure with a null field.
    """
    pieces = rejected.withColumn(
        "_piece",
        F.explode(
            F.when(~F.col("count_ok"), F.array(F.lit(None).cast("string"))).otherwise(
                F.split("error", ERROR_SEPARATOR)
            )
        ),
    )
    reason = F.when(~F.col("count_ok"), F.lit(FIELD_COUNT)).otherwise(
        F.substring_index("_piece", ": ", -1)
    )
    field = F.when(F.col("count_ok"), F.regexp_extract("_piece", r"^(.*): [a-z_]+$", 1))
    return pieces.withColumn("field", field).withColumn("reason", reason).drop("_piece")


def bound_fields(annotated: DataFrame) -> DataFrame:
    """Each bound line with its fields keyed by header name (positions both have)."""
    n = F.least(F.size("header"), F.size("fields"))
    return annotated.filter(F.col("usable")).select(
        "file_path",
        "generation",
        "line_no",
        "field_count",
        F.map_from_arrays(F.slice("header", 1, n), F.slice("fields", 1, n)).alias("fields"),
        "count_ok",
    )


def typed_rows(annotated: DataFrame, contract: Contract) -> DataFrame:
    """Valid lines of ``contract`` files as typed rows, columns in contract order."""
    typed = [
        parse_as(F.col(slot_value(j)), f.type).cast(f.spark_type).alias(f.name)
        for j, f in enumerate(contract.fields)
    ]
    keep = (F.col("contract") == F.lit(contract.name)) & F.col("valid")
    return keep_rows(annotated, keep, [F.col("file_path"), F.col("generation"), F.col("line_no"), *typed])


def rejected_rows(annotated: DataFrame) -> DataFrame:
    """Every rejected line with its table (the file stem), text and error."""
    return keep_rows(
        annotated,
        F.col("usable") & ~F.col("valid"),
        [
            F.col("stem").alias("table"),
            F.col("file_path"),
            F.col("generation"),
            F.col("line_no"),
            F.col("line").alias("raw_line"),
            F.col("error"),
            F.col("count_ok"),
            F.col("raw_row"),
        ],
    )
