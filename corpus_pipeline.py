"""Turn raw documents into a training mix: filter, de-duplicate, decontaminate, weigh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.decontamination import contaminated_spans
from tallyforge.llm.minhash import near_duplicates
from tallyforge.llm.mixing import mixed
from tallyforge.llm.repeats import repeated_spans, without_spans
from tallyforge.llm.store import stored
from tallyforge.llm.toxicity import fit_toxicity, with_toxicity

#: Words that a passage must share with an earlier document for it to go.
REPEATED_WORDS = 50


def _rows(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a key of each row's own in the order of ``doc_id``.

    That is ``doc_id`` itself unless some are null or repeated; then the rows are
    numbered, null last.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    place = F.monotonically_increasing_id()
    ordered = docs.withColumn("_row", place).sort(F.asc_nulls_last("doc_id"), F.xxhash64("text"), "_row")
    return stored(ordered.withColumn("_row", place))


def _bare(docs: DataFrame, *names: str) -> DataFrame:
    """The text and the named columns, with all others packed into ``_rest``, where no operator meets their names."""
    rest = [c for c in docs.columns if c not in ("text", *names)]
    return docs.select("text", *names, F.struct(F.lit(0).alias("_"), *rest).alias("_rest"))


def _full(bare: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    rest = bare.schema["_rest"].dataType.names
    return bare.select(*(F.col(f"_rest.`{c}`").alias(c) if c in rest else F.col(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity network scores below one half."""
    model = fit_toxicity(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _full(with_toxicity(_bare(docs), model).where("toxicity < 0.5"), docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies (four fifths of five-word shingles in common)."""
    rows = _rows(docs)
    later = near_duplicates(rows.select("_row", "text"), percent=80, key="_row").where("_row > component_id").select("_row")
    return rows.join(later, "_row", "left_anti").select(docs.columns)


def _cut(docs: DataFrame, found: DataFrame, spans: str) -> DataFrame:
    """Cut the spans; documents left without any words go if they had some. ``n_chars`` follows, where there is one."""
    cut = F.size(spans) > 0
    shorter = without_spans(found.withColumn("_cut", cut), spans).where("not _cut or text rlike '[^ \\t-\\r]'")
    out = _full(shorter, docs.withColumn("_cut", F.lit(True)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_cut"), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return out.drop("_cut")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that already stand in an earlier document."""
    return _cut(docs, repeated_spans(_bare(_rows(docs), "_row"), min_words=REPEATED_WORDS, anchor_words=8, key="_row"), "repeats")


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items."""
    return _cut(docs, contaminated_spans(_bare(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")), "leaks")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Say how many ``copies`` of each document the mix takes; those it doesn't take go."""
    rows = _rows(docs)
    copies = mixed(rows.select("_row", "text", "source"), key="_row").where("copies > 0").select("_row", "copies")
    kept = [c for c in docs.columns if c != "copies"]
    return rows.drop("copies").join(copies, "_row").select(*kept, "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_near_copy),
    ("repeated passages", cut_repeats),
    ("benchmark passages", cut_benchmarks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to what the one before it stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
