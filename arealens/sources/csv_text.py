"""Parse CSV files or blocks stored in a ``content`` column into records and cells.

Spark's CSV reader applies one schema to all files and matches columns by position. Headers vary
between extracts, so they are parsed with built-in string functions instead, one task per batch of
files. The format is RFC 4180 with a header; a leading byte-order mark and empty lines are ignored.
Record numbers in a block are offset by ``records_before``. All other columns are passed through.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from arealens.functions.parsing import (
    MISSING_TOKENS,
    is_number_sql,
    is_integer_sql,
    nullify_tokens_sql,
    to_number,
    to_time,
)
from arealens.functions.sql import array_sql, literal, quote
from arealens.operators.cleaning import (
    CleaningSpec,
    clean,
    columns_of_type,
    nullify_sentinels,
)

_FIELD = r'(?:"(?:[^"]++|"")*+"?)?+[^,\r\n]*+'
RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
PLAIN_RECORD = r"[^\r\n]++"
_QUOTED_FIELD = r'(?s)^"(.*)"([^"]*)\z'


def split_records(
    files: DataFrame, cols: Sequence[str], spec: CleaningSpec
) -> DataFrame:
    """Return one row per record with ``record_no``, ``too_long`` and ``cols``, cleaned by ``spec``.

    Each column maps to the first header field with that name, ignoring case. Missing columns,
    missing trailing fields and missing-value tokens become null. Records with more fields than the
    header are flagged ``too_long`` because their values may be misaligned.
    """
    indices = array_sql(
        f"int(array_position(_names, {literal(col.lower())})) - 1" for col in cols
    )
    indexed_df = (
        with_header(files)
        .selectExpr("*", "transform(header, name -> lower(name)) AS _names")
        .selectExpr("*", f"{indices} AS _places", "size(_names) AS _width")
    )
    raw_df = (
        _explode_records(indexed_df)
        .where("record_no IS NOT NULL")
        .selectExpr("*", "transform(_places, place -> get(_cells, place)) AS _picked")
        .selectExpr(
            *_passthrough_columns(files),
            "record_no",
            "size(_cells) > _width AS too_long",
            *(
                f"get(_picked, {index}) AS {quote(col)}"
                for index, col in enumerate(cols)
            ),
        )
    )
    records = clean(raw_df, spec)
    text_cols = [col for col in columns_of_type(records, "text") if col in cols]
    return records.withColumns(
        {col: expr(nullify_tokens_sql(quote(col))) for col in text_cols}
    )


def split_cells(files: DataFrame) -> DataFrame:
    """Return one row per record and header field.

    Adds ``record_no``, ``field_no``, ``column_name`` and ``cell``. Records with more fields than
    the header are dropped without renumbering the rest. An empty file yields a single row of nulls.
    """
    return (
        _explode_records(with_header(files))
        .where("header IS NULL OR size(_cells) BETWEEN 0 AND size(header)")
        .selectExpr("*", "posexplode_outer(header) AS (_place, column_name)")
        .selectExpr(
            *_passthrough_columns(files),
            "record_no",
            "_place + 1 AS field_no",
            "column_name",
            f"{nullify_tokens_sql('get(_cells, _place)')} AS cell",
        )
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Compute ``inferred_type``, ``n_values`` and ``n_missing`` per file and header field.

    Records are not sampled, so a single non-numeric value makes a numeric column infer as string.
    The passthrough columns of ``files`` must uniquely identify a file.
    """
    cells = (
        _explode_records(with_header(files))
        .selectExpr(
            "*", "coalesce(size(_cells) BETWEEN 0 AND size(header), false) AS _usable"
        )
        .selectExpr("*", "posexplode(header) AS (_place, column_name)")
        .selectExpr(
            "*",
            f"IF(_usable, {nullify_tokens_sql('get(_cells, _place)')}, NULL) AS _cell",
        )
    )
    return cells.groupBy(
        *_passthrough_columns(files), expr("_place + 1 AS field_no"), "column_name"
    ).agg(
        expr(f"{inferred_type_sql('_cell', 'count_if(_usable)')} AS inferred_type"),
        expr("count(_cell) AS n_values"),
        expr("count_if(_usable) - count(_cell) AS n_missing"),
    )


def parse_with_header(blocks: DataFrame) -> DataFrame:
    """Parse blocks that share a header into string columns, dropping records with extra fields.

    Duplicate column names (ignoring case) get a numeric suffix: ``x``, ``x.1``. A header mismatch
    fails the job.
    """
    parsed_df = with_header(blocks)
    name_counts = Counter()
    exprs = []
    header = (
        next((row.header for row in parsed_df.select("header").take(1)), None) or []
    )
    for index, name in enumerate(header):
        suffix = name_counts[name.lower()]
        name_counts[name.lower()] += 1
        exprs.append(
            f"get(_cells, {index}) AS {quote(f'{name}.{suffix}' if suffix else name)}"
        )
    matches = f"header IS NULL OR header = {array_sql(map(literal, header))}"
    validated = expr(
        f"IF({matches}, header, raise_error('The files have different headers.'))"
    )
    records = _explode_records(parsed_df.withColumn("header", validated))
    return records.where("size(_cells) BETWEEN 0 AND size(header)").selectExpr(*exprs)


def with_types(
    raw_df: DataFrame, schema: str | StructType | None = None, text: Sequence[str] = ()
) -> DataFrame:
    """Replace missing-value tokens with null and cast columns to declared or inferred types.

    Inference triggers a scan and keeps the columns listed in ``text`` (ignoring case) as strings.
    """
    cleaned_df = nullify_sentinels(raw_df, MISSING_TOKENS)
    if schema is None:
        type_exprs = (
            inferred_type_sql(quote(name), "count(*)") for name in raw_df.columns
        )
        types = dict(
            zip(raw_df.columns, cleaned_df.selectExpr(*type_exprs, "count(*)").first())
        )
        types |= {
            name: "string" for name in types if name.lower() in map(str.lower, text)
        }
    else:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        types = {field.name: field.dataType.simpleString() for field in fields}
    parsers = {"double": to_number, "timestamp_ntz": to_time}
    typed_cols = []
    for name, dtype in types.items():
        value = (
            parsers[dtype](name)
            if dtype in parsers
            else F.col(quote(name)).try_cast(dtype)
        )
        typed_cols.append(value.alias(name))
    return cleaned_df.select(*typed_cols)


def inferred_type_sql(value_expr: str, count_expr: str) -> str:
    """Build a SQL aggregate that infers a string column's narrowest type; nulls rule out bigint."""
    return f"""CASE
        WHEN {count_expr} = 0 THEN 'string'
        WHEN count_if({is_integer_sql(value_expr)}) = {count_expr} THEN 'bigint'
        WHEN count_if({is_number_sql(value_expr)}) = count({value_expr}) THEN 'double'
        ELSE 'string'
    END"""


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` column with each file's field names, or null if the file is empty."""
    without_bom = r"IF(startswith(content, '\uFEFF'), substring(content, 2), content)"
    lines_expr = f"""IF(contains(_text, '"'),
        regexp_extract_all(_text, {literal(RECORD)}, 0),
        regexp_extract_all(_text, {literal(PLAIN_RECORD)}, 0))"""
    return (
        files.selectExpr("*", f"{without_bom} AS _text")
        .selectExpr("* EXCEPT (content, _text)", f"{lines_expr} AS _lines")
        .selectExpr("*", f"{_fields_sql('get(_lines, 0)')} AS header")
    )


def _explode_records(files: DataFrame) -> DataFrame:
    data_lines = "slice(_lines, 2, greatest(size(_lines), 0))"
    offset = "records_before" if "records_before" in files.columns else "0L"
    return files.selectExpr(
        "* EXCEPT (_lines)", f"posexplode_outer({data_lines}) AS (_index, _line)"
    ).selectExpr(
        "*", f"{offset} + _index + 1 AS record_no", f"{_fields_sql('_line')} AS _cells"
    )


def _fields_sql(line: str) -> str:
    unquoted = f"""replace(regexp_replace(field, {literal(_QUOTED_FIELD)}, '$1$2'), '""', '"')"""
    return f"""IF(contains({line}, '"'),
        transform(regexp_extract_all({line} || ',', {literal(f"({_FIELD}),")}, 1),
            field -> IF(startswith(field, '"'), {unquoted}, field)),
        split({line}, ',', -1))"""


def _passthrough_columns(files: DataFrame) -> list[str]:
    return [
        quote(col) for col in files.columns if col not in ("content", "records_before")
    ]
