"""Tell a file's format from its first lines.

Files whose extension names a format (.json, .jsonl, .csv, .txt, .text, .psv, in any case,
optionally gzip) are the training set; a random forest learns the format from simple
statistics of their first lines (how many lines look like JSON objects, commas and pipes
per line, leading integers, quotes, letters and spaces). Files with an unknown extension or
none are then labelled. Features are computed by one aggregation over the first lines of
every object and training and scoring run as Spark ML jobs, so nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions.paths import last_segment
from haulage.plans.lines import distinct_lines
from haulage.plans.listing import current_objects
from haulage.tables import load_table

# File extension (lower case, without a compression suffix) -> the format it declares.
FORMAT_BY_EXTENSION = {"json": "json", "jsonl": "json", "csv": "csv", "txt": "text",
                       "text": "text", "psv": "delimited"}

HEAD_LINES = 8

# Below this probability no learnt format is given.
LEAST_PROBABILITY = 0.6

FEATURES = ["f_object", "f_array", "f_quote_key", "f_commas", "f_pipes", "f_int_comma",
            "f_quotes", "f_letters", "f_spaces", "f_length", "f_blank", "f_null_token",
            "f_comma_cv"]


def extension_of(key) -> F.Column:
    """Lower-cased extension of the file name, without a trailing '.gz'; '' when none."""
    name = F.regexp_replace(F.lower(last_segment(key)), r"\.gz$", "")
    return F.when(F.instr(name, ".") > 1, F.regexp_extract(name, r"\.([^.]*)$", 1)).otherwise("")


def head_features(file_lines: DataFrame, head: int = HEAD_LINES) -> DataFrame:
    """Per object: statistics of its first ``head`` lines (line_no <= head), one row each."""
    first = distinct_lines(file_lines.where(F.col("line_no") <= head), ["line"])
    line = F.col("line")
    length = F.greatest(F.length(line), F.lit(1))
    commas = F.length(line) - F.length(F.regexp_replace(line, ",", ""))
    pipes = F.length(line) - F.length(F.regexp_replace(line, r"\|", ""))
    quotes = F.length(line) - F.length(F.regexp_replace(line, '"', ""))
    letters = F.length(F.regexp_replace(line, r"[^\p{L}]", ""))
    spaces = F.length(line) - F.length(F.regexp_replace(line, " ", ""))
    trimmed = F.trim(line)
    return first.groupBy("object_id").agg(
        F.avg(trimmed.startswith("{").cast("double")).alias("f_object"),
        F.avg((trimmed.startswith("[") | trimmed.startswith("]")).cast("double")).alias("f_array"),
        F.avg(line.rlike(r'"\s*:').cast("double")).alias("f_quote_key"),
        F.avg(commas).alias("f_commas"),
        F.avg(pipes).alias("f_pipes"),
        F.avg(line.rlike(r"^-?[0-9]+,").cast("double")).alias("f_int_comma"),
        F.avg(quotes / length).alias("f_quotes"),
        F.avg(letters / length).alias("f_letters"),
        F.avg(spaces / length).alias("f_spaces"),
        F.avg(F.log1p(F.length(line))).alias("f_length"),
        F.avg((trimmed == "").cast("double")).alias("f_blank"),
        F.avg(line.contains("\\N").cast("double")).alias("f_null_token"),
        F.coalesce(F.stddev_pop(commas) / F.greatest(F.avg(commas), F.lit(1.0)), F.lit(0.0))
        .alias("f_comma_cv"))


def labelled_files(objects: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Current objects with text lines: key, extension, declared format (null when the
    extension names none) and the head features."""
    cur = current_objects(objects, ["object_id"])
    known = F.create_map(*[x for k, v in FORMAT_BY_EXTENSION.items() for x in (F.lit(k), F.lit(v))])
    ext = extension_of("object_key")
    return (cur.join(head_features(file_lines), "object_id")
            .withColumn("extension", ext)
            .withColumn("declared", known[ext]))


@dataclass
class FormatModel:
    model: PipelineModel
    held_out_accuracy: float | None


def train_format_model(files: DataFrame, seed: int = 42, held_out: float = 0.2) -> FormatModel:
    """Fit the classifier on files with a declared format; accuracy is measured on a
    held-out share chosen by a hash of the object id."""
    known = files.where(F.col("declared").isNotNull())
    bucket = F.pmod(F.xxhash64("object_id"), F.lit(100))
    train = known.where(bucket >= int(held_out * 100))
    test = known.where(bucket < int(held_out * 100))
    indexer = StringIndexer(inputCol="declared", outputCol="label", handleInvalid="keep")
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=6, seed=seed, labelCol="label")
    fitted_indexer = indexer.fit(train)
    back = IndexToString(inputCol="prediction", outputCol="predicted",
                         labels=fitted_indexer.labels)
    model = Pipeline(stages=[fitted_indexer, assemble, forest, back]).fit(train)
    accuracy = None
    scored = model.transform(test)
    if scored.limit(1).count():
        accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    return FormatModel(model, accuracy)


def label_of(predicted: F.Column, probability: F.Column) -> F.Column:
    """The learnt format, but ``custom`` for files whose first lines are mostly ``<integer>,<token>``,
    a format that no extension declares, and ``unknown`` for files unlike every learnt one."""
    custom = (F.col("f_int_comma") >= 0.5) & (F.col("f_commas") < 3)
    return (F.when(custom, "custom").when(probability < LEAST_PROBABILITY, "unknown")
            .otherwise(predicted))


def infer_formats(objects: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Label every text file whose extension names no format with the learnt format and
    the model's probability for it."""
    files = labelled_files(objects, file_lines)
    trained = train_format_model(files)
    unknown = files.where(F.col("declared").isNull())
    scored = trained.model.transform(unknown)
    top = F.array_max(vector_to_array(F.col("probability")))
    return scored.select("object_id", "bucket_name", "object_key", "extension",
                         label_of(F.col("predicted"), top).alias("format"), top.alias("probability"),
                         F.lit(trained.held_out_accuracy).cast("double").alias("held_out_accuracy"))


def infer_format_from_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return infer_formats(load_table(spark, tables_dir, "objects"),
                         load_table(spark, tables_dir, "file_lines"))
