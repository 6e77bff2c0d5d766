"""Test the corpus pipeline on the sample documents plus synthetic cases for each stage."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from freshet.llm import jobs
from freshet.llm.tables import SCHEMAS, read_table
from freshet.llm.tokens import resolve_tokenizer_path
from freshet.runtime.session import create_small_df
from tests.building import collect_sorted
from tests.llm import brute_force
from tests.llm.corpus import apply_random_edits, with_conflicting_columns

JUNK, ORIGINAL, NEAR_COPY, QUOTING, LEAKING, LONG, QUOTED_WHOLE = range(5000, 5007)


def documents(spark, rows):
    return with_conflicting_columns(create_small_df(spark, rows, SCHEMAS["documents"]))


def test_pipeline_applies_every_stage(spark, small_dir, sample_texts, tmp_path):
    rng = random.Random(1)
    labels, benchmark = (
        read_table(spark, small_dir, name) for name in ("labels", "benchmark")
    )
    high_quality_ids = [
        doc_id for (doc_id,) in collect_sorted(labels.filter("quality = 1"), "doc_id")
    ]
    words = " ".join(sample_texts[doc_id] for doc_id in high_quality_ids).split(" ")

    def make_text(n_words):
        return " ".join(rng.choices(words, k=n_words))

    original, item = make_text(400), make_text(30)
    texts = sample_texts | {
        JUNK: " | ".join(make_text(300).split()),
        ORIGINAL: original,
        NEAR_COPY: apply_random_edits(rng, original, 2),
        QUOTING: f"{make_text(200)} {original[500:1000]} {make_text(200)}",
        LEAKING: f"{make_text(200)} {item} {make_text(200)}",
        LONG: make_text(30_000),
        QUOTED_WHOLE: original[1200:2000],
    }
    rows = [(doc_id, text, "en", "test", len(text)) for doc_id, text in texts.items()]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    items = benchmark.union(create_small_df(spark, [(-1, item)], SCHEMAS["benchmark"]))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path))
    tokens_by_doc = {}
    for doc_id, _, ids in collect_sorted(pieces, "doc_id", "piece", "ids"):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4"))
    assert [doc_id for doc_id in tokens_by_doc if doc_id >= JUNK] == [
        ORIGINAL,
        QUOTING,
        LONG,
    ]
    assert len(tokens_by_doc.keys() & set(high_quality_ids)) > 0.8 * len(
        high_quality_ids
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER_FILE))
    spans = brute_force.removed_spans(
        {x: texts[x] for x in (ORIGINAL, QUOTING, LONG)}, 50
    )
    for doc_id, removed in spans.items():
        deduped_text = "".join(
            part.decode(errors="ignore")
            for part in brute_force.kept_parts(texts[doc_id], removed)
        )
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(deduped_text, add_special_tokens=False).ids,
            1,
        ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_empty_input(spark, tmp_path, name, stage):
    for table in ("labels", "benchmark"):
        create_small_df(spark, [], SCHEMAS[table]).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    clean_rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, "some text", None, "b", None),
    ]
    dirty_rows = [
        *clean_rows,
        clean_rows[2],
        (3, None, "en", "c", 1),
        (None, "no id", "en", "a", 5),
    ]
    result = stage(spark, documents(spark, dirty_rows), str(tmp_path))
    if name == "best_fit_packing":
        assert collect_sorted(result, "doc_id", "length", "offset") == [
            (1, 1, 3),
            (2, 1, 4),
            (3, 3, 0),
        ]
    else:
        assert result.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert collect_sorted(result) == clean_rows
    assert stage(spark, documents(spark, []), str(tmp_path)).collect() == []
