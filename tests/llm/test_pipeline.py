"""Every stage takes effect, keeps clean documents and copes with odd rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as cp


def frame(spark):
    rng = random.Random(5)
    words = ["river", "stone", "letter", "window", "under", "bright", "seven", "early", "paper", "garden", "The", "road", "quiet"]
    prose = lambda n: ". ".join(" ".join(rng.choices(words, k=9)) for _ in range(n))
    item = prose(3)
    copy = prose(20)
    texts = [prose(20) for _ in range(30)] + [copy, copy, copy + " end", "Before. " + item + " " + prose(9), prose(5) + " mail joe@example.com now", None, "", ""]
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)] + [(None, prose(12), None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"), item


def test_stages(spark, tmp_path):
    docs, item = frame(spark)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(k, 1, 0) for k in range(9)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    ids = lambda d: sorted(r.doc_id for r in d.collect() if r.doc_id is not None)
    base = str(tmp_path)
    assert cp.keep_good_quality(spark, docs, base).count() == docs.count()
    kept = cp.keep_one_of_near_duplicates(spark, docs, base)
    assert ids(kept) == [k for k in range(38) if k not in (31, 32, 36, 37)] and kept.columns == docs.columns and kept.count() == 35
    assert ids(cp.drop_contaminated(spark, docs, base)) == [k for k in range(38) if k != 33]
    masked = {r.doc_id: r for r in cp.mask_personal_data(spark, docs, base).collect()}
    assert masked[34].text.endswith("mail [EMAIL] now") and masked[34].n_chars == len(masked[34].text) and masked[35].text is None
    assert {r.doc_id: r for r in docs.where("doc_id != 34").collect()} == {k: r for k, r in masked.items() if k not in (34, None)}
    for _, stage in cp.STAGES:
        assert stage(spark, docs.limit(0), base).count() == 0


def test_different_texts_with_one_id_stay(spark):
    river, stone = (" ".join(f"{word}{k}" for k in range(80)) for word in ("river", "stone"))
    docs = spark.createDataFrame([(1, river), (1, stone), (1, stone), (2, river)], "doc_id long, text string")
    assert sorted(map(tuple, cp.keep_one_of_near_duplicates(spark, docs, "").collect())) == [(1, river), (1, stone)]


@pytest.mark.parametrize("folder", ["odd"])
def test_run(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    packed = cp.run(spark, base)
    total = spark.read.parquet(f"{base}/documents.parquet").count()
    assert 0.3 * total < packed.select("doc_id").distinct().count() < total
