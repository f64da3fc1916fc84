"""Parsers for raw dumps: comments and submissions as JSON Lines, hand labels as CSV.

Files are read as lines and parsed against a declared schema, so a malformed line keeps its text and
file name and never fails a job. Each `parse_*` function adds two columns to its input: `record`, a
struct of typed fields, and `reason`, which is null unless the line is rejected. Blank lines and CSV
headers are dropped.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from threadlens.functions.fields import (
    parse_csv_record,
    parse_integer,
    parse_json_object,
    preserve_number_literals,
)
from threadlens.functions.reuse import evaluate_once
from threadlens.sources import schemas

# The CSV header row of every label file.
LABEL_HEADER = "Input_id,labeldem,labelgop,labeldjt"


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all files under `path` as `file_name` and `raw_line`, in batch or streaming mode."""
    lines = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("raw_line"),
    )


def parse_comments(lines: DataFrame) -> DataFrame:
    """Parse comment records, ignoring fields outside the declared schema."""
    return _parse_json(lines, schemas.COMMENTS)


def parse_submissions(lines: DataFrame) -> DataFrame:
    """Parse submission records, preserving every field of the dump.

    Fields outside the declared schema, including nested ones, are kept as JSON text in the
    `other_fields` map, so nothing is lost when the dumps add a field or change its type.
    """
    all_fields = F.from_json("raw_line", "map<string,string>")
    other_fields = F.map_filter(
        all_fields, lambda name, _: ~name.isin(*schemas.SUBMISSIONS)
    )
    parsed_df = _parse_json(lines, schemas.SUBMISSIONS)
    return parsed_df.withColumn(
        "record", F.col("record").withField("other_fields", other_fields)
    )


def parse_labels(lines: DataFrame) -> DataFrame:
    """Parse label records, keeping every value as its original string."""
    line = F.regexp_replace("raw_line", r"\r\z", "")
    record = parse_csv_record(line, schemas.to_ddl(schemas.LABELS))
    return (
        lines.filter(~_is_blank() & (line != LABEL_HEADER))
        .withColumn("record", evaluate_once(record))
        .withColumn("reason", F.when(F.col("record.input_id").isNull(), "no_id"))
    )


PARSERS = {
    "comments": parse_comments,
    "submissions": parse_submissions,
    "labels": parse_labels,
}


def _is_blank() -> Column:
    return F.col("raw_line").rlike(r"\A *+\r?\z")


def _parse_json(lines: DataFrame, fields: schemas.Fields) -> DataFrame:
    # Parse all fields as strings first, because numbers may be quoted or unquoted.
    string_schema = schemas.to_ddl(dict.fromkeys(fields, "string"))
    line, record = F.col("raw_line"), F.col("record")
    string_fields = [
        name for name, data_type in fields.items() if data_type == "string"
    ]
    typed_columns = [
        (
            F.col("texts")[name]
            if name in string_fields
            else parse_integer(record[name])
        ).alias(name)
        for name in fields
    ]
    reason = F.when(record.isNull(), "unreadable").when(record["id"].isNull(), "no_id")
    return (
        lines.filter(~_is_blank())
        .withColumn(
            "record", evaluate_once(parse_json_object(line, f"struct<{string_schema}>"))
        )
        .withColumn(
            "texts",
            evaluate_once(preserve_number_literals(line, record, string_fields)),
        )
        .withColumns({"reason": reason, "record": F.struct(*typed_columns)})
        .drop("texts")
    )
