"""Read CSV deliveries as numbered lines and parse them into typed rows.

A delivery is a DataFrame with one row per physical line: `file_name`, `line_no` and the raw
content, as `line_text` or, for non-UTF-8 files, as `line_bytes`. Tracking each line's position
lets a load determine line order and trace rejected records back to their source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    translate,
    url_decode,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StructType,
)

from tillhouse.schemas import PRODUCT_TYPES, Table
from tillhouse.sources.scratch import stage

POSITION_COLUMNS = ("file_name", "line_no")
HEADER_LINE = 1
NULL_MARKER = r"\N"

# Patterns a field must match before casting; a plain cast would also accept " 7" or "2015-1".
_TYPE_PATTERNS = {
    IntegerType: r"\A[+-]?\d+\z",
    LongType: r"\A[+-]?\d+\z",
    DecimalType: r"\A[+-]?\d+(?:\.\d+)?\z",
    DateType: r"\A(?!0000)\d{4}-\d\d-\d\d\z",
}

# Matches one field after a comma, either double-quoted (with "" as an escaped quote) or unquoted.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'

# Windows-1252 differs from Latin-1 only for the bytes 0x80 to 0x9F. Five of those bytes
# are undefined and keep their code points.
_LATIN_1_CONTROLS = bytes(range(0x80, 0xA0)).decode("latin-1")
_WINDOWS_1252_CHARS = "".join(
    char.encode("latin-1").decode("cp1252", "ignore") or char
    for char in _LATIN_1_CONTROLS
)


@dataclass(frozen=True)
class Dialect:
    """CSV quoting and encoding options. Both LF and CRLF line endings are always accepted."""

    quoted: bool = False
    windows_1252: bool = False


PLAIN = Dialect()
QUOTED_WINDOWS_1252 = Dialect(quoted=True, windows_1252=True)


def get_dialect(table: Table) -> Dialect:
    """Return a table's CSV dialect: quoted Windows-1252 for product types, otherwise plain."""
    return QUOTED_WINDOWS_1252 if table == PRODUCT_TYPES else PLAIN


def delivery_table(table: Table) -> Table:
    """Return the table definition for the raw CSV delivery of `table`."""
    line_ddl = (
        "line_bytes BINARY" if get_dialect(table).windows_1252 else "line_text STRING"
    )
    return Table(
        f"{table.name}_csv",
        f"file_name STRING, line_no BIGINT, {line_ddl}",
        key=POSITION_COLUMNS,
    )


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read plain CSV files with a header line into typed rows."""
    return parse_lines(read_delivery(spark, path), schema).select(*schema.names)


def load_quoted_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read quoted Windows-1252 CSV files with a header line into typed rows."""
    delivery_df = read_delivery(spark, path, QUOTED_WINDOWS_1252)
    return parse_lines(delivery_df, schema, QUOTED_WINDOWS_1252).select(*schema.names)


def read_delivery(
    spark: SparkSession, path: str, dialect: Dialect = PLAIN
) -> DataFrame:
    """Read the files under a path or glob into a delivery DataFrame of numbered lines."""
    lines_df = add_line_numbers(add_file_metadata(spark.read.text(path, lineSep="\n")))
    if dialect.windows_1252:
        return lines_df.select(
            *POSITION_COLUMNS, col("line_text").cast("binary").alias("line_bytes")
        )
    return lines_df


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file and block offset to each line of a batch or streaming text read.

    A very large file may arrive as part files in a `file_name=<name>` folder. Spark then supplies
    `file_name` as a partition column, and the parts are ordered by path.
    """
    path = col("_metadata.file_path")
    if "file_name" in text_df.columns:
        file_name = coalesce("file_name", lit(""))
        file_id = lit("")
    else:
        encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        file_name = url_decode(encoded_name)
        file_id = path
    return text_df.select(
        file_name.alias("file_name"),
        file_id.alias("file"),
        path.alias("piece"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number the lines from `add_file_metadata` per file, regardless of how many tasks read it.

    Lines get consecutive IDs within each block, and cumulative block line counts convert those IDs
    to line numbers. Only the list of blocks is sorted. Files with the same name in different
    folders have their path appended to the name, and are ordered by path.
    """
    block_keys = ["piece", "block_start"]
    indexed_df = stage(lines_df.withColumn("tick", monotonically_increasing_id()))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name", "file").orderBy(*block_keys)
    )
    name_window = Window.partitionBy("file_name")
    is_duplicate_name = F.min("file").over(name_window) != F.max("file").over(
        name_window
    )
    unique_name = concat_ws(" ", "file_name", when(is_duplicate_name, col("file")))
    offsets_df = (
        indexed_df.groupBy("file_name", "file", *block_keys)
        .agg(count("*").alias("lines"), F.max("tick").alias("last_tick"))
        .select(
            *block_keys,
            unique_name.alias("name"),
            (cumulative_lines - col("last_tick")).alias("shift"),
        )
    )
    joined_df = indexed_df.join(stage(offsets_df), block_keys)
    return joined_df.selectExpr(
        "name AS file_name", "tick + shift AS line_no", "line_text"
    )


def parse_lines(
    delivery_df: DataFrame,
    schema: StructType,
    dialect: Dialect = PLAIN,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parse each data line into its position, its decoded `line_text` and the schema's columns.

    Header and empty lines are skipped. Fields are mapped by position and extra ones are ignored.
    Fields that are missing, empty, equal to the null marker or invalid for their type become null.
    `carry` lists additional input columns to pass through.
    """
    decoded_text = (
        _decode_windows_1252("line_bytes") if dialect.windows_1252 else col("line_text")
    )
    lines_df = delivery_df.select(
        *POSITION_COLUMNS, *carry, decoded_text.alias("line_text")
    )
    line = col("line_text")
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    fields = (
        _split_quoted_fields(record)
        if dialect.quoted
        else split(record, ",", len(schema) + 1)
    )
    typed_columns = [
        _cast_field(get("fields", index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return (
        lines_df.filter((col("line_no") != HEADER_LINE) & ~line.isin("", "\r"))
        .withColumn("fields", fields)
        .select(*lines_df.columns, *typed_columns)
    )


def _decode_windows_1252(column_name: str) -> Column:
    return translate(
        decode(column_name, "ISO-8859-1"), _LATIN_1_CONTROLS, _WINDOWS_1252_CHARS
    )


def _split_quoted_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN)), unquote
    )


def _cast_field(field: Column, data_type: DataType) -> Column:
    pattern = _TYPE_PATTERNS.get(type(data_type))
    is_valid = field.rlike(pattern) if pattern else ~field.isin("", NULL_MARKER)
    return when(is_valid, field).try_cast(data_type)
