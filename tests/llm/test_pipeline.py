"""Every stage keeps the table's columns and its decisions take effect."""

import corpus_pipeline
from probelake.llm import jobs
from probelake.llm.storage import stored


def test_stages_follow_each_other(spark, data_dir):
    docs = jobs.table(spark, data_dir, "documents")
    labels = {r.doc_id: r.quality for r in jobs.table(spark, data_dir, "labels").collect()}
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    columns, ids = docs.columns, set(texts)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, data_dir), "test-stage")
        assert docs.columns == columns
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept < ids
        ids = kept
    assert len({texts[i] for i in ids}) == len(ids)
    bad = [i for i in labels if labels[i] == 0]
    assert sum(i in ids for i in bad) <= 0.1 * len(bad)
    mixed = stored(corpus_pipeline.mix(spark, docs, data_dir), "test-stage")
    assert mixed.columns == columns and mixed.select("doc_id").distinct().count() <= len(ids)
    packed = corpus_pipeline.pack_sequences(spark, mixed, data_dir)
    assert packed.where("piece = 0").count() == mixed.count()
    assert packed.where("size(ids) = length").count() == packed.count()


def test_near_copies_with_repeated_and_missing_ids(spark, data_dir):
    #: Made-up texts of different words.
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, one), (1, one), (2, two), (2, three), (None, four), (None, four), (None, one), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, data_dir).collect()
    assert sorted(r.text or "" for r in kept) == ["", one, two, three, four]


def test_rules_keep_good_documents_of_any_length(spark, data_dir):
    docs = jobs.table(spark, data_dir, "documents")
    quality = jobs.table(spark, data_dir, "labels").select("doc_id", "quality")
    kept = corpus_pipeline.apply_rules(spark, docs, data_dir).join(quality, "doc_id")
    assert kept.where("quality = 1").count() >= 0.98 * docs.join(quality, "doc_id").where("quality = 1").count()


def test_stages_take_odd_rows_and_empty_tables(spark, data_dir):
    docs = jobs.table(spark, data_dir, "documents")
    #: Made-up rows without text, id or source, and columns that carry names the stages use themselves.
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "word " * 80), (-3, " \n"), (-3, " \n")], "doc_id long, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True).selectExpr("*", "1 as row", "'x' as quality_score", "2 as _quality", "3 as _row", "4 as size", "5 as ids")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "test-stage")
        assert docs.columns == columns, name
    assert docs.where("row = 1 and quality_score = 'x' and _quality = 2 and _row = 3 and size = 4 and ids = 5").count() == docs.count() > 0
    assert corpus_pipeline.pack_sequences(spark, docs, data_dir).where("piece = 0").count() == docs.count()
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), data_dir).count() == 0, name
