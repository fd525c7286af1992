"""Tests for the built-in corpus jobs and the pipeline, using sample tables and synthetic cases."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stitchwork.llm import equivalent_sql, jobs
from tests.helpers import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import apply_random_edits, random_words, sha256
from tests.llm.test_license_scan import PHRASES
from tests.llm.test_toxicity import INSULTS

SCHEMAS = {
    "repeated_passages": "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    "url_verdicts": "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    "nearest_vectors": "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    "near_duplicate_groups": "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    "archived_pages": (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
        "refers_to:bigint"
    ),
}


def table(sample, name):
    return pq.read_table(Path(sample.folder, f"{name}.parquet"))


def texts(sample):
    return collect_rows(table(sample, "documents").select(["doc_id", "text"]))


@pytest.mark.parametrize("job", SCHEMAS)
def test_job_matches_equivalent_sql(spark, sample, job):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{sample.folder}/{name}.parquet'"
        )
    result_df = getattr(jobs, job)(spark, sample.folder)
    assert result_df.schema.simpleString() == f"struct<{SCHEMAS[job]}>"
    assert_rows(
        result_df, connection.execute(getattr(equivalent_sql, job.upper())).fetchall()
    )


def test_repeated_bytes_matches_brute_force(spark, sample):
    expected = []
    for (doc_id, text), mask in brute_force.mark_repeated_bytes(texts(sample)).items():
        retained_bytes = bytes(brute_force.drop_marked(text.encode(), mask))
        spans = brute_force.runs(mask)
        expected.append(
            (doc_id, len(mask), sum(mask), len(spans), sha256(retained_bytes))
        )
    assert_rows(jobs.repeated_bytes(spark, sample.folder), expected)


def test_license_labels_matches_brute_force(spark, sample):
    actual_by_id = {
        row[0]: row[1:]
        for row in collect_rows(jobs.license_labels(spark, sample.folder))
    }
    for doc_id, text in texts(sample):
        word_count, matches = brute_force.find_phrase_positions(text, PHRASES)
        starts = [start for _, start in matches]
        labels = sorted(dict(matches))
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert actual_by_id[doc_id][:5] == (
            word_count,
            len(matches),
            *start_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(actual_by_id[doc_id][5].split(","))


def test_held_out_labels_do_not_affect_toxicity_scores(spark, sample, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = table(sample, "labels")
    flipped = [
        r | {"toxic": r["toxic"] ^ is_held_out(r["doc_id"])} for r in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped, labels.schema), tmp_path / "labels.parquet"
    )
    pq.write_table(table(sample, "documents"), tmp_path / "documents.parquet")
    scores = collect_rows(jobs.toxicity_scores(spark, sample.folder))
    assert all(
        row[1] == is_held_out(row[0]) and row[3] == (row[2] >= 0.7) for row in scores
    )
    assert_rows(jobs.toxicity_scores(spark, str(tmp_path)), scores)


def write_tables(folder, sample, **rows_by_table):
    for name in ("documents", "labels", "benchmark"):
        arrow_table = pa.Table.from_pylist(
            rows_by_table.get(name, []), table(sample, name).schema
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_affects_only_its_target_documents(spark, sample, tmp_path):
    rng = random.Random(14)
    languages = {n: "de" if n % 2 else "en" for n in range(300)}
    alphabets = {"en": "abcdef", "de": "uvwxyz"}
    words = {
        n: random_words(rng, 150, alphabets[language])
        for n, language in languages.items()
    }
    toxic_ids = set(range(200, 260))
    benchmark_words = random_words(rng, 30)
    for n in toxic_ids:
        words[n] += rng.choices(INSULTS, k=8)
    words[2], words[4] = words[0], apply_random_edits(rng, words[0], 1)
    words[6] = words[6] + words[0][:60]
    words[8] = words[8] + apply_random_edits(rng, benchmark_words, 2)
    docs = [
        {
            "doc_id": n,
            "text": " ".join(doc_words),
            "lang": languages[n],
            "n_chars": len(" ".join(doc_words)),
        }
        for n, doc_words in words.items()
    ] + [{"doc_id": 300}]
    labels = [
        {"doc_id": n, "quality": 1, "toxic": int(n in toxic_ids)} for n in range(250)
    ]
    folder = write_tables(
        tmp_path,
        sample,
        documents=docs,
        labels=labels,
        benchmark=[{"text": " ".join(benchmark_words)}],
    )

    retained_df, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, retained_df, folder).write.parquet(f"{folder}/{name}")
        input_df, retained_df = retained_df, spark.read.parquet(f"{folder}/{name}")
        assert retained_df.schema == input_df.schema
        dropped_ids.append(
            {row[0] for row in collect_rows(input_df)}
            - {row[0] for row in collect_rows(retained_df)}
        )
    assert dropped_ids == [toxic_ids, {2, 4}, set(), {8}]
    deduplicated_text = " ".join(words[6][:150]) + " "
    changed_rows = [
        row for row in collect_rows(retained_df) if row[1] != docs[row[0]].get("text")
    ]
    assert changed_rows == [(6, deduplicated_text, "en", None, len(deduplicated_text))]

    sampled_languages = (
        corpus_pipeline.STAGES[-1][1](spark, retained_df, folder)
        .toArrow()["lang"]
        .to_pylist()
    )
    assert sampled_languages.count("en") / len(sampled_languages) == pytest.approx(
        0.49 / 0.65, abs=0.06
    )


def test_pipeline_runs_on_empty_tables(spark, sample, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_tables(tmp_path, sample))
    assert mixed_df.columns == [
        *table(sample, "documents").column_names,
        "domain",
        "rate",
        "copy",
    ]
    assert_rows(mixed_df, [])
