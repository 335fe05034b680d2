"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The join is exact. Documents with the same shingle set count as one. Each
other document sends only its shingles with the smallest codes: two similar
documents must share a certain number of them, so documents that share too
few with anybody drop out, and the rest is sorted into groups by their rarest
shared shingles. Passages found in many documents chain unrelated ones into
groups that grow with the table; those are sorted again by the shingles that
are rarest among all that their sets hold. Within a group a T-occurrence search (DivideSkip) finds the
documents that reach the required overlap: short inverted lists are merged,
long ones are only probed for the candidates that are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.chunks import (
    NO_ID, answers, chunked, key_ranges, packed_by_range, unpacked)
from salesmart.llm.components import connected_components
from salesmart.llm.storage import stored
from salesmart.llm.text import in_small_batches
from salesmart.llm.word_codes import mixed, window_codes, word_codes

SHINGLE_WORDS = 5
SIMILAR_PCT = 75
RANGE_DOCS = 4000  # a document sends some hundred keys, so a range of them takes about 100 MB
GROUP_DOCS = 5000
CHAINED_DOCS = 1000  # larger groups are sorted again
STARTS = 8


def shingle_sets(texts: pd.Series, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle codes of each text, A-Z in lower case.

    A text of fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    codes, first = word_codes(texts, lower=True)
    windows = window_codes(codes, words)
    short = lambda part: mixed(window_codes(part, len(part)) + np.uint64(len(part)))
    return [np.unique(windows[a:b - words + 1]) if b - a >= words
            else short(codes[a:b]) if b > a else codes[:0]
            for a, b in zip(first[:-1], first[1:])]


def set_codes(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent sums that together identify each set."""
    sums = lambda codes: np.array([s.sum(dtype=np.uint64) for s in codes], np.uint64).astype(np.int64)
    return sums(sets), sums(mixed(s + np.uint64(1)) for s in sets)


def least_overlap(size: int, similar_pct: int) -> int:
    """Shingles that a set of ``size`` must share with any set similar to it."""
    return -(-size * similar_pct // 100)


def prefix(size: int, similar_pct: int) -> tuple[int, int]:
    """How many smallest shingles a set sends, and how many of them a similar set shares.

    Of the sets' common shingles at least the first n lie among the first
    size - overlap + n of each. The count to share holds for every partner: a
    smaller partner sends fewer.
    """
    extra = lambda n: n * 15 // 100 + 1
    partner = least_overlap(size, similar_pct)
    return (min(size, size - least_overlap(size, similar_pct) + extra(size)),
            min(extra(partner), partner))


def similar_links(sets: list[np.ndarray], similar_pct: int = SIMILAR_PCT) -> Iterator[tuple[int, int]]:
    """Links (i, j) that join all sets connected by similarity, not every similar pair."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    keys, token = np.unique(np.concatenate(sets), return_inverse=True)
    doc = np.repeat(np.arange(n), sizes)
    tokens = np.split(token, np.cumsum(sizes)[:-1])
    index = np.sort(token * np.int64(n) + doc)  # inverted lists, one after another
    ends = np.searchsorted(index, np.arange(len(keys) + 1) * np.int64(n))
    lengths = np.diff(ends)

    def search(q: int) -> np.ndarray:
        own = tokens[q][np.argsort(lengths[tokens[q]], kind="stable")]
        needed = least_overlap(len(own), similar_pct)
        long = min(needed - 1, int(needed / (0.01 * log2(lengths[own[-1]] + 1) + 1)))
        short_lists, long_lists = own[:len(own) - long], own[len(own) - long:]
        merged = np.concatenate([index[ends[t]:ends[t + 1]] for t in short_lists]) % n
        found, shared = np.unique(merged, return_counts=True)
        near = (shared >= needed - long) & (found != q)
        near &= (sizes[found] * 100 >= sizes[q] * similar_pct)
        near &= (sizes[q] * 100 >= sizes[found] * similar_pct)
        found, shared = found[near], shared[near]
        for k, t in enumerate(long_lists):
            if not len(found):
                break
            held = index[ends[t]:ends[t + 1]] % n
            at = np.searchsorted(held, found)
            shared = shared + (held[np.minimum(at, len(held) - 1)] == found)
            alive = shared + (long - k - 1) >= needed
            found, shared = found[alive], shared[alive]
        union = sizes[found] + sizes[q] - shared
        return found[100 * shared >= similar_pct * union]

    # Sets connected to one chosen set need no more links among themselves, so
    # they are excused while all others search. The choice must stay the same:
    # a link between sets excused for different components would be lost.
    component = np.arange(n)
    waiting = np.ones(n, dtype=bool)
    starts = np.argsort(sizes, kind="stable")[np.arange(1, 2 * STARTS, 2) * n // (2 * STARTS)]
    chosen = None
    for at, q in enumerate([*starts, *range(n)]):
        if at == STARTS:
            chosen = int(np.bincount(component, minlength=n).argmax())
        if not waiting[q] or chosen is not None and component[q] == component[chosen]:
            continue
        waiting[q] = False
        for other in search(q):
            a, b = component[q], component[other]
            if a != b:
                component[component == max(a, b)] = min(a, b)
                yield q, int(other)


def near_duplicates(docs: DataFrame, similar_pct: int = SIMILAR_PCT,
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents link when their shingle sets overlap by ``similar_pct`` percent
    of the union; ``component_id`` is the smallest doc_id reachable by links,
    the document's own if it has none. Texts without words link with nothing.
    Null texts are empty, a null doc_id comes last, repeated rows keep a row
    each, an empty table gives no rows. Different texts may share a doc_id or
    have none; each is compared on its own.
    """
    n_docs = docs.count()
    ranges = key_ranges(n_docs, RANGE_DOCS)
    texts, chunks = chunked(in_small_batches(docs), n_docs)
    # With the text in the hash, rows that share an id or have none spread over all chunks.
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("long"))

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                sets = shingle_sets(part["text"], words)
                set_a, set_b = set_codes(sets)
                yield pd.DataFrame({
                    "chunk": part["chunk"].to_numpy(), "doc_id": part["doc_id"].to_numpy(),
                    "n_shingles": [len(s) for s in sets], "set_a": set_a, "set_b": set_b})

    summary = stored(texts.mapInPandas(
        summarize, "chunk long, doc_id long, n_shingles long, set_a long, set_b long"), "shingles")
    same = ["n_shingles", "set_a", "set_b"]
    first = (summary.where("n_shingles > 0").groupBy(*same)
             .agg(F.min(F.struct("doc_id", "chunk")).alias("f")))
    first = stored(first.select(*same, F.col("f.doc_id").alias("first_id"),
                                F.col("f.chunk").alias("chunk")), "distinct-sets")

    def distinct_sets(docs: pd.DataFrame, firsts: pd.DataFrame) -> tuple[pd.DataFrame, list[np.ndarray]]:
        """(first_id, set_a, set_b) of the chunk's first copies in a fixed order, and their sets."""
        docs = docs[docs["doc_id"].isin(firsts["first_id"])]
        sets = shingle_sets(docs["text"], words)
        set_a, set_b = set_codes(sets)
        held = pd.DataFrame({"first_id": docs["doc_id"].to_numpy(np.int64), "set_a": set_a, "set_b": set_b,
                             "at": np.arange(len(sets))})
        held = held.merge(firsts[["first_id", "set_a", "set_b"]]).drop_duplicates(
            ["first_id", "set_a", "set_b"]).sort_values(["first_id", "set_a", "set_b"])
        return held, [sets[i] for i in held["at"]]

    def ask(docs: pd.DataFrame, firsts: pd.DataFrame) -> pd.DataFrame:
        _, sets = distinct_sets(docs, firsts)
        sent = [s[:prefix(len(s), similar_pct)[0]] for s in sets]
        if not sent:
            return pd.DataFrame({"range": [], "chunk": [], "keys": [], "counts": [], "places": []})
        keys, at, counts = np.unique(np.concatenate(sent), return_index=True, return_counts=True)
        places = np.repeat(np.arange(len(sent), dtype=np.uint32), [len(s) for s in sent])[at]
        return packed_by_range(docs["chunk"].iloc[0], ranges, keys,
                               counts=counts.astype(np.uint32), places=places)

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        """Keys of two or more sets, with their number of sets and the first set that has them."""
        keys, inverse = np.unique(unpacked(rows["keys"], np.uint64), return_inverse=True)
        held = np.bincount(inverse, unpacked(rows["counts"], np.uint32)).astype(np.int64)
        chunk = np.repeat(rows["chunk"].to_numpy(np.int64), rows["keys"].str.len() // 8)
        node = (chunk << 32) + unpacked(rows["places"], np.uint32)
        leader = np.full(len(keys), NO_ID)
        np.minimum.at(leader, inverse, node)
        return answers(rows, held[inverse] > 1, held=held[inverse], leaders=leader[inverse])

    def select(docs: pd.DataFrame, common: pd.DataFrame) -> pd.DataFrame:
        """Sets that share enough to have a partner, with the leaders of their rarest keys."""
        firsts = common[common["keys"].isna()]
        common = common[common["keys"].notna()]
        keys, held, leaders = (unpacked(common[c], t) for c, t in (
            ("keys", np.uint64), ("held", np.int64), ("leaders", np.int64)))
        order = np.argsort(keys)
        keys, held, leaders = keys[order], held[order], leaders[order]
        out = []
        held_sets, sets = distinct_sets(docs, firsts)
        for place, (set_a, set_b, s) in enumerate(zip(held_sets["set_a"], held_sets["set_b"], sets)):
            sent, least = prefix(len(s), similar_pct)
            at = np.searchsorted(keys, s[:sent])
            at = at[keys[np.minimum(at, len(keys) - 1)] == s[:sent]] if len(keys) else at[:0]
            if len(at) >= least:
                rarest = at[np.lexsort((keys[at], held[at]))][:len(at) - least + 1]
                node = (int(docs["chunk"].iloc[0]) << 32) + place
                out.append((node, len(s), set_a, set_b, np.unique(leaders[rarest]), s.view(np.int64)))
        return pd.DataFrame(out, columns=["node", *same, "leaders", "shingles"])

    by_chunk = texts.groupBy("chunk")
    keys = by_chunk.cogroup(first.groupBy("chunk")).applyInPandas(
        ask, "range long, chunk long, keys binary, counts binary, places binary")
    common = keys.groupBy("range").applyInPandas(
        shared, "chunk long, keys binary, held binary, leaders binary")
    # Ids and codes are never null, as pandas would turn them into inexact doubles.
    asked = ["first_id", "set_a", "set_b"]
    common = common.withColumns({c: F.lit(0).cast("long") for c in asked}).unionByName(
        first.select("chunk", *asked), allowMissingColumns=True)
    nodes = stored(by_chunk.cogroup(common.groupBy("chunk")).applyInPandas(
        select, "node long, n_shingles long, set_a long, set_b long, leaders array<long>, shingles array<long>"),
        "candidates")

    groups = connected_components(nodes.select(F.col("node").alias("a"),
                                               F.explode("leaders").alias("b")))
    links = _links_in_groups(_without_chains(nodes.join(groups, "node"), similar_pct), similar_pct)
    linked = (connected_components(links).join(nodes.select("node", *same), "node")
              .join(first.drop("chunk"), same).select(*same, "first_id", "component"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    linked = linked.join(smallest, "component").select(*same, "smallest")
    member = summary.join(first.drop("chunk").join(linked, same, "left"), same, "left")
    return member.select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_shingles",
        F.nullif(F.coalesce("smallest", "first_id", "doc_id"), F.lit(NO_ID)).alias("component_id"))


def _without_chains(nodes: DataFrame, similar_pct: int, group_docs: int = CHAINED_DOCS) -> DataFrame:
    """(node, component, shingles) with groups of more than ``group_docs`` sets cut into smaller ones.

    Whatever order all shingles are put in, the first one that two similar
    sets share is among the first size - overlap + 1 of each. With the rarest
    in front, only sets that share a rare shingle stay together. Sets that
    share none have no partner and are left out.
    """
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("_n"))
    large = sizes.where(F.col("_n") > group_docs).select("component")
    held = (nodes.join(large, "component", "left_semi")
            .select("node", "n_shingles", F.explode("shingles").alias("shingle"))
            .withColumn("held", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("held > 1"))
    # Shingles of one set alone come first in the order and are only counted.
    by_node = Window.partitionBy("node")
    alone = F.col("n_shingles") - F.count(F.lit(1)).over(by_node)
    before = alone + F.row_number().over(by_node.orderBy("held", "shingle")) - 1
    first = (held.withColumn("before", before)
             .where(F.col("before") * 100 <= F.col("n_shingles") * (100 - similar_pct)))
    leader = F.min("node").over(Window.partitionBy("shingle"))
    groups = connected_components(first.select(F.col("node").alias("a"), leader.alias("b")))
    columns = ["node", "component", "shingles"]
    return (nodes.join(large, "component", "left_anti").select(*columns)
            .unionByName(nodes.drop("component").join(groups, "node").select(*columns)))


def _links_in_groups(nodes: DataFrame, similar_pct: int, group_docs: int = GROUP_DOCS) -> DataFrame:
    """(a, b) links between similar sets of the same group.

    A group of more than ``group_docs`` sets is cut into blocks, and every two
    blocks meet in a task of their own, so memory stays bounded.
    """
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / group_docs).cast("int")
    dealt = (nodes.join(sizes, "component")
             .withColumn("_blocks", blocks)
             .withColumn("_own", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select("component", "node", "shingles", F.least("_own", "_other").alias("_i"),
                     F.greatest("_own", "_other").alias("_j")))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        sets = [s.view(np.uint64) for s in rows["shingles"]]
        ids = rows["node"].to_numpy()
        links = list(similar_links(sets, similar_pct)) if len(sets) > 1 else []
        return pd.DataFrame({"a": ids[[i for i, _ in links]], "b": ids[[j for _, j in links]]},
                            dtype="int64")

    return dealt.groupBy("component", "_i", "_j").applyInPandas(search, "a long, b long")
