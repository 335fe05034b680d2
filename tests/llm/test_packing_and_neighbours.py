"""Packed token ids and nearest vectors against exact versions."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd

from salesmart.llm import neighbours, packing


def test_packed_ids_are_those_of_the_tokenizer(spark, odd_dir):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    table = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(10**9, "a  b\n\n c <|endoftext|> it's   "), (10**9 + 1, ""),
                               (10**9 + 2, "end <|endoftext|> next <|endoftext|><|endoftext|>")],
                              "doc_id long, text string"))
    rows = packing.pack_documents(table, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    ids = {r.doc_id: [*exact.encode(r.text or "", add_special_tokens=False).ids, 0]
           for r in table.collect()}
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for r in rows:
        part = np.asarray(ids[r.doc_id][r.start:r.start + r.length], dtype="<u4")
        assert r.length == len(part) <= 2048 and r.ids_crc32 == zlib.crc32(part.tobytes())


def test_nearest_vectors(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    odd = [(10**6, [0.0] * 64), (10**6 + 1, [float("nan")] * 64), (10**6 + 2, None)]
    table = table.select("vec_id", "embedding").union(
        spark.createDataFrame(odd, "vec_id long, embedding array<float>"))
    queries = table.where("vec_id % 20 = 0").select("vec_id")
    found = neighbours.nearest(table, queries).toPandas()
    rows = {r.vec_id: np.array(r.embedding, dtype=float) for r in table.collect() if r.embedding}
    rows = {i: v for i, v in rows.items() if np.isfinite(v).all() and v.any()}
    ids, v = np.array(list(rows)), np.stack(list(rows.values()))
    hits = total = 0
    for query, got in found.groupby("query_id"):
        scores = v @ rows[query]
        scores[ids == query] = -np.inf
        hits += len(set(ids[np.lexsort((ids, -scores))[:20]]) & set(got["vec_id"]))
        total += 20
        assert np.allclose(got["score"], [rows[i] @ rows[query] for i in got["vec_id"]])
    assert found["query_id"].nunique() == sum(i % 20 == 0 for i in rows)
    assert hits >= 0.9 * total


def test_no_neighbour_is_lost_in_a_larger_table(spark):
    v = np.random.default_rng(5).normal(size=(20_000, 32)).astype(np.float32)
    rows = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(v)), "embedding": v.tolist()}),
                                 "vec_id long, embedding array<float>")
    found = neighbours.nearest(rows, rows.where("vec_id % 400 = 0").select("vec_id")).toPandas()
    scores = v[::400].astype(float) @ v.T.astype(float)
    scores[np.arange(50), np.arange(0, 20_000, 400)] = -np.inf
    want = np.argsort(-scores, axis=1)[:, :20]
    assert found.sort_values(["query_id", "rank"])["vec_id"].tolist() == want.ravel().tolist()
