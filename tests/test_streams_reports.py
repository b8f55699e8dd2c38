import os

import pyarrow.parquet as pq
import pytest
from riskframe.jobs.scoring import default_scorer, score_requests
from riskframe.jobs.tables import ledger, table
from riskframe.operators import customers
from riskframe.streaming import rfm_stream, score_stream
from riskframe.streaming.ledger_stream import ingest_stream


def _split_files(src: str, folder: str, parts: int) -> list[str]:
    """Cut one parquet file into ``parts`` files that keep the stored row order."""
    t = pq.read_table(src)
    size = -(-t.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), p)
        paths.append(p)
    return paths


def _stage(src_folder: str, dst: str, paths: list[str]):
    os.makedirs(dst, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(dst, os.path.basename(p)))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ledger_stream_restart_equals_batch(spark, sf001, tmp_path):
    parts = _split_files(os.path.join(sf001, "ledger.parquet"), str(tmp_path / "parts"), 4)
    landing = str(tmp_path / "landing")
    _stage(str(tmp_path / "parts"), landing, parts[:2])
    table_path, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    ingest_stream(spark, landing, table_path, ck, files_per_batch=1)
    _stage(str(tmp_path / "parts"), landing, parts[2:])
    ingest_stream(spark, landing, table_path, ck, files_per_batch=1)
    ingest_stream(spark, landing, table_path, ck, files_per_batch=1)
    assert _bag(spark.read.parquet(table_path)) == _bag(ledger(spark, sf001))


def test_rfm_stream_restart_equals_batch(spark, sf001, tmp_path):
    parts = _split_files(os.path.join(sf001, "ledger.parquet"), str(tmp_path / "parts"), 3)
    landing = str(tmp_path / "landing")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _stage(str(tmp_path / "parts"), landing, parts[:1])
    rfm_stream.run_rfm_stream(spark, landing, out, ck, files_per_batch=1)
    _stage(str(tmp_path / "parts"), landing, parts[1:])
    rfm_stream.run_rfm_stream(spark, landing, out, ck, files_per_batch=1)
    streamed = rfm_stream.current_rfm(spark, out)
    batch = customers.rfm(ledger(spark, sf001))
    cols = batch.columns

    def rounded(df):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())

    assert rounded(streamed) == rounded(batch)


def test_score_stream_restart_equals_batch(spark, sf001, tmp_path):
    parts = _split_files(os.path.join(sf001, "score_requests.parquet"), str(tmp_path / "parts"), 3)
    landing = str(tmp_path / "landing")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    scorer = default_scorer()
    _stage(str(tmp_path / "parts"), landing, parts[:2])
    score_stream.run_score_stream(spark, landing, out, ck, scorer, files_per_batch=1)
    _stage(str(tmp_path / "parts"), landing, parts[2:])
    score_stream.run_score_stream(spark, landing, out, ck, scorer, files_per_batch=1)
    batch_scores, batch_rejects = score_requests(table(spark, sf001, "score_requests"), scorer)
    assert _bag(score_stream.scores(spark, out)) == _bag(batch_scores)
    assert _bag(score_stream.rejects(spark, out)) == _bag(batch_rejects.select("request_id", "reason"))
