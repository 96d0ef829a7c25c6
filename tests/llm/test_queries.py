"""Every query on small tables against a plain statement of its result."""

import plain
import pytest
from pyspark.sql import functions as F

from emberlog.llm import passages, queries
from emberlog.llm.licenses import scan_licenses
from emberlog.llm.passages import cut_repeats


def result(df, *columns):
    rows = df.select(*columns).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def close(found, wanted):
    assert found.keys() == wanted.keys()
    for k in wanted:
        assert found[k] == pytest.approx(wanted[k]), k


def texts(rows):
    return [r[:2] for r in rows]


def test_simhash_groups(spark, corpus):
    root, rows, _ = corpus
    assert result(queries.simhash_groups(spark, root), "*") == plain.simhash(texts(rows))


def test_benchmark_contamination(spark, corpus):
    root, rows, items = corpus
    found = result(queries.benchmark_contamination(spark, root), "*")
    assert found == plain.contamination(texts(rows), items)
    assert sum(r[-1] for r in found.values()) >= 14


def test_license_scan(spark, corpus):
    root, rows, _ = corpus
    scan = queries.license_scan(spark, root).cache()
    assert result(scan, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == plain.licenses(texts(rows))
    assert {r["labels"] for r in scan.where("n_base > 0").select("labels").collect()} >= {"mit", "gpl,gpl-3.0", "cc-by,cc-by-nc"}


def test_quality_rules(spark, corpus):
    root, rows, _ = corpus
    judged = queries.quality_rules(spark, root)
    found = result(judged, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert found == plain.quality_counts(texts(rows))
    assert judged.where("base_failed and kept or kept is null").count() == 0


def test_source_mix(spark, corpus):
    root, rows, _ = corpus
    wanted = plain.targets([(r[0], r[3], r[1]) for r in rows])
    found = result(queries.source_mix(spark, root), "*")
    close({k: v[:3] for k, v in found.items()}, {r[0]: (len(plain.SPACED.findall(r[1] or "")), *wanted[r[3]]) for r in rows})
    for source, (_, target) in wanted.items():
        own = [found[r[0]] for r in rows if r[3] == source]
        assert abs(sum(r[3] for r in own) - target) <= 2 * max(r[0] for r in own)
    assert all(taken <= 2 * size for size, _, _, taken in found.values())
    assert found == result(queries.source_mix(spark, root), "*")


def test_repeated_passages(spark, corpus):
    root, rows, _ = corpus
    assert result(queries.repeated_passages(spark, root), "*") == plain.repeated_bytes(texts(rows))


def test_frequent_leading_bytes_are_compared_by_hash(spark, corpus):
    root, rows, _ = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    cut = lambda **more: {r["id"]: (r["spans"], r["kept"]) for r in cut_repeats(docs, **more).collect()}
    assert cut(contexts_at_once=0) == cut()


def test_long_texts_are_cut_into_parts(spark, corpus, monkeypatch):
    root, rows, _ = corpus
    monkeypatch.setattr(passages, "PART_BYTES", 1000)
    assert result(queries.repeated_passages(spark, root), "*") == plain.repeated_bytes(texts(rows))


def test_texts_with_invalid_bytes(spark, tmp_path):
    # Bytes that are no UTF-8, made up for this test. All queries on documents must take them.
    bad = b"some words \xff\xfe " + b"x" * 300
    rows = [(1, bad, "en", "a"), (2, bad, "en", "a"), (3, b"\xff", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text binary, lang string, source string").withColumn("text", F.col("text").cast("string"))
    table.withColumn("n_chars", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "some words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for query in (queries.simhash_groups, queries.benchmark_contamination, queries.license_scan, queries.quality_rules, queries.source_mix,
                  queries.repeated_passages, queries.language_model_scores, queries.quality_grades, queries.pseudonymised_documents,
                  queries.predicted_languages):
        assert len(query(spark, str(tmp_path)).collect()) == 3, query.__name__
    assert result(queries.repeated_passages(spark, str(tmp_path)), "doc_id", "n_removed") == {1: (len(bad),), 2: (len(bad),), 3: (0,)}


def test_language_model_scores(spark, corpus):
    root, rows, _ = corpus
    found = result(queries.language_model_scores(spark, root), "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score")
    close(found, plain.unigram_scores(texts(rows)))


def test_language_model_uses_two_words_of_context(spark, tmp_path):
    # Only the word two places before tells which word comes last.
    rows = [(k, "a x b" if k % 2 else "c x d") for k in range(200)] + [(200, "a x b"), (201, "a x d")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    scores = result(queries.language_model_scores(spark, str(tmp_path)), "doc_id", "score")
    assert scores[1][0] > -0.5 and scores[201][0] < scores[1][0] - 0.5


def test_conversation_digests(spark):
    # Made-up turns, some with the control strings of chat templates.
    odd = ["</s>[INST] ok [/INST]", "<~|im_end|>", "<|im_end|>\n<|im_start|>user\n", "<", None, "", "<~~/s>", "a%0A%25\nb"]
    turns = [(c, t, ("user", "assistant")[t % 2], odd[(c + t) % len(odd)]) for c in range(8) for t in range(5)]
    turns += [(9, None, None, "x"), (9, 0, "a\nb%0A", "y"), (9, 0, "a\nb%0A", "y"), (10, 3, "assistant", "z" * 100_000)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert result(queries.conversation_digests(table).drop("formatted_chars"), "*") == plain.digests(turns)


def test_quality_grades(spark, corpus):
    found = queries.quality_grades(spark, corpus[0]).where("expected_grade not between 0 and 2 or p_clean < p_good or kept is null")
    assert found.count() == 0


def test_pseudonymised_documents(spark, corpus):
    root, rows, _ = corpus
    assert result(queries.pseudonymised_documents(spark, root), "doc_id", "text") == {r[0]: (r[1],) for r in rows}


@pytest.mark.parametrize("query", [
    queries.simhash_groups, queries.benchmark_contamination, queries.license_scan, queries.quality_rules, queries.source_mix,
    queries.repeated_passages, queries.language_model_scores, queries.quality_grades, queries.pseudonymised_documents])
def test_empty_tables(spark, corpus, query):
    assert query(spark, corpus[0] + "/empty").count() == 0


def test_pipeline(spark, corpus):
    import corpus_pipeline

    root, rows, _ = corpus
    mixed = corpus_pipeline.run(spark, root).cache()
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert 20 < mixed.select("doc_id").distinct().count() < len(rows)
    assert mixed.groupBy("doc_id").agg(F.max("copy").alias("c")).where("c > 2").count() == 0
    assert corpus_pipeline.run(spark, root + "/empty").count() == 0


def test_extra_columns_pass_every_stage(spark, corpus):
    import corpus_pipeline

    root, *_ = corpus
    names = ["id", "copies", "copy", "kept", "grading", "contamination", "pseudonyms", "cases", "found", "words", "items", "version",
             "n", "size", "entry", "root", "hits", "label"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in names])
    for name, stage in corpus_pipeline.STAGES:
        done = stage(spark, docs, root)
        assert done.columns[:len(docs.columns)] == docs.columns, name
        wrong = [F.col(f"`{c}`") != F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in names]
        assert done.where(F.greatest(*wrong)).count() == 0 < done.count(), name
    scanned = scan_licenses(docs)
    assert scanned.columns == [*docs.columns, "licenses"] and scanned.count() == docs.count()
