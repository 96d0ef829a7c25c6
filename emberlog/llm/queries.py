"""The training-data operators applied to a folder of tables. Each query covers all rows and whole texts."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlog.llm.chat import canonical_turns, format_turns, read_spans, read_turns
from emberlog.llm.decontamination import mark_contamination
from emberlog.llm.languages import tag_languages, train_tagger
from emberlog.llm.licenses import scan_licenses
from emberlog.llm.mixing import mix
from emberlog.llm.negatives import hard_negatives
from emberlog.llm.ngrams import score_texts
from emberlog.llm.outliers import judge_texts
from emberlog.llm.passages import cut_repeats
from emberlog.llm.prefixes import conversation_paths, ending_digests, prefix_tree
from emberlog.llm.pseudonyms import pseudonymise
from emberlog.llm.quality import grade_texts, train_grader
from emberlog.llm.simhash import near_duplicate_groups
from emberlog.session import read_table

KEY_SETTING = "emberlog.pseudonym.key"

GOOD = 2
"""The grade of texts worth keeping."""


def text_grades(labels: DataFrame) -> DataFrame:
    """Grades from the two labels: 0 for toxic texts, 1 for others of low quality, 2 for good ones."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, GOOD)
    return labels.select("doc_id", grade.alias("grade"))


def graded_documents(docs: DataFrame, labels: DataFrame, into: str = "grading") -> DataFrame:
    """``docs`` with their grading in a struct ``into``."""
    return grade_texts(docs, train_grader(docs, text_grades(labels)), into=into)


def is_good(grading: Column) -> Column:
    """False where a grade below good is the more likely one."""
    return F.coalesce(grading["tails"][GOOD - 1] >= 0.5, F.lit(True))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, the chances of being clean of abuse and of being good, and the decision."""
    graded = graded_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    tails = F.col("grading.tails")
    return graded.select("doc_id", F.col("grading.expected").alias("expected_grade"), tails[0].alias("p_clean"),
                         tails[1].alias("p_good"), is_good(F.col("grading")).alias("kept"))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key of the pseudonyms, from the setting ``emberlog.pseudonym.key``.

    Where none is set, the session gets a random one, so that nobody can undo the pseudonyms by a known key. It is kept in the
    same setting for as long as the session lasts.
    """
    if not spark.conf.get(KEY_SETTING, ""):
        spark.conf.set(KEY_SETTING, token_hex(32))
    return spark.conf.get(KEY_SETTING).encode()[:64]


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with pseudonyms for its personal data, and how many values of which kinds were replaced."""
    done = pseudonymise(read_table(spark, root, "documents"), pseudonym_key(spark))
    return done.select("doc_id", "text", F.size("pseudonyms").alias("n_replaced"),
                       F.array_join(F.array_sort(F.array_distinct("pseudonyms.kind")), ",").alias("kinds"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, the group named by its smallest id."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"), shingle=3, radius=2)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and of which items."""
    marked = mark_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    found = F.col("contamination")
    return marked.select(
        "doc_id", found["n_words"].alias("n_words"), F.size(found["hits"]).cast("long").alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"), _sha256(F.array_join(found["items"], ",")).alias("items_sha256"),
        (F.size(found["hits"]) > 0).alias("contaminated"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from each document, against its source's target."""
    mixed = mix(read_table(spark, root, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License statements of every document: where the plain phrases stand, and the labels of all rules."""
    docs = read_table(spark, root, "documents")
    counted = docs.select("doc_id", "text", F.coalesce(F.regexp_count(
        F.lower("text"), F.lit("[^\\x00-/:-`{-\\x7F]+")), F.lit(0)).cast("long").alias("n_words"))
    found = F.col("licenses")
    plain = F.filter(found, lambda d: d["phrase"].isNotNull())
    kept = F.filter(found, lambda d: d["kept"])
    names = lambda a: F.array_join(F.array_sort(F.array_distinct(F.transform(a, lambda d: d["label"]))), ",")
    return scan_licenses(counted).select(
        "doc_id", "n_words", F.size(plain).cast("long").alias("n_base"),
        F.array_min(plain["start"]).cast("long").alias("first_word"), F.array_max(plain["start"]).cast("long").alias("last_word"),
        names(plain).alias("base_labels"), names(F.concat(plain, kept)).alias("labels"),
        F.coalesce(F.array_max(kept["confidence"]), F.lit(0.0)).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation for training and digest what can be read back: all turns, and the texts to learn from."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    records = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows")).select(
        "conv_id", F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content"))).alias("messages"))
    done = format_turns(canonical_turns(records)).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(
        read_spans(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), _sha256(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document, whether the base rules failed it, and whether it is kept."""
    judged = judge_texts(read_table(spark, root, "documents"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    cut = cut_repeats(read_table(spark, root, "documents"), size=200)
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a trigram model that learns from nine tenths of them, chosen by their ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(read_table(spark, root, "documents"), held_out, order=3).withColumnRenamed("id", "doc_id")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, predicted from its text alone by a model that learns from four fifths of them, chosen by their ids."""
    docs = read_table(spark, root, "documents")
    held_out = lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
    tagged = tag_languages(docs, train_tagger(docs, ~held_out(F.col("doc_id"))))
    return tagged.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), F.col("language").alias("lang_pred"), "score",
                         F.size("runs").alias("n_runs"))


def prefix_digests(conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations (``conv_id``, ``turns``) have, with a digest of the ids of those that end there."""
    paths = conversation_paths(conversations)
    nodes, digests = prefix_tree(paths), ending_digests(paths)
    return nodes.join(digests, "ends", "left").drop("ends").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth row by id."""
    return hard_negatives(embeddings, F.col("vec_id") % 50 == 0)
