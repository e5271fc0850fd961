"""Sharding, mixing, archives and vector links on small rows."""

import base64
import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np

from eventide.llm.archives import EMPTY_MEMBER, member, read_archives, record, salvage, write_archives
from eventide.llm.mixing import mix_sources, mixed_rows, source_targets
from eventide.llm.near_vectors import near_vectors
from eventide.llm.sharding import Permutation, shard_rows
from eventide.session import new_run_dir


def test_permutation_is_one_to_one_both_ways():
    for size in (1, 2, 3, 17, 1000, 4097):
        places = Permutation(size, seed=3).place(np.arange(size))
        assert sorted(places) == list(range(size))
        assert (Permutation(size, seed=3).row(places) == np.arange(size)).all()


def test_shards_are_even_and_reproducible(spark):
    docs = spark.createDataFrame([(i % 90 if i else None, "old") for i in range(101)], "doc_id int, shard string")
    runs = [sorted(map(tuple, shard_rows(docs.repartition(n), 4, ["doc_id"]).collect()), key=str) for n in (1, 5)]
    assert runs[0] == runs[1]
    slots = defaultdict(list)
    for _, shard, slot in runs[0]:
        slots[shard].append(slot)
    assert sorted(map(len, slots.values())) == [25, 25, 25, 26]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_rows(docs.limit(0), 4, ["doc_id"]).count() == 0


def shared_out(sizes):
    """Weights 1, 2, 3 in turn; what exceeds three times a source is shared out again."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sizes)}
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and open_:
        share, left = left / sum(weight[s] for s in open_), 0.0
        for s in sorted(open_):
            target[s] += share * weight[s]
            if target[s] >= 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                open_.discard(s)
    return target


def test_targets_and_mix(spark):
    sizes = {"a": 9000, "b": 30, "c": 500, "d": 4000, "e": 10, "f": 0, "é": 2500}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert all(math.isclose(got[s], t, abs_tol=1e-6) for s, t in shared_out(sizes).items())
    rows = [(i, s or None, 1 + i % 40) for i, s in enumerate(["a"] * 3000 + ["b"] * 400 + [""] * 300)] + [(None, "a", None)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), "size")
    first, again = (sorted(map(str, m.collect())) for m in (mixed, mix_sources(mixed, "size")))
    assert first == again and len(first) == len(rows)
    taken, target, shards = Counter(), {}, Counter()
    for r in mixed.collect():
        assert len(r.copies) <= 3
        taken[r.source] += (r["size"] or 0) * len(r.copies)
        target[r.source] = r.target
        shards.update(r.copies)
    assert all(abs(taken[s] - t) <= 0.01 * t + 40 for s, t in target.items())
    assert mixed_rows(mixed).count() == sum(shards.values()) and set(shards) == set(range(8))
    assert mix_sources(mixed.limit(0), "size").count() == 0


def test_archive_round_trip(spark):
    rows = [(1, "http://a", "same ü"), (5, None, "same ü"), (3, "http://b\r\nX: y", "same ü"), (2, "u", None), (4, "u", ""), (6, "u", "WARC/1.1\r\n\r\n")]
    path = new_run_dir(spark, "archive")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 5), 5: ("response", None), 3: ("revisit", 5), 2: ("revisit", 4), 4: ("response", None), 6: ("response", None)}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i].payload is None if got[i].refers_to else bytes(got[i].payload) == payload


def test_archive_files_are_bounded_and_copies_keep_one_response(spark):
    rng = np.random.default_rng(15)
    rows = [(i, "u", "common page" if i % 3 else rng.bytes(3000).hex()) for i in range(600)]
    path = new_run_dir(spark, "archive")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path, file_bytes=100_000)
    sizes = [r.length for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    # A block ends with the record that fills it.
    assert sum(sizes) > 600_000 and max(sizes) < 100_000 + 16 * 4000
    got = read_archives(spark, path).collect()
    assert sorted(r.page_id for r in got) == list(range(600))
    assert {(r.record_type, r.refers_to) for r in got if r.page_id % 3} == {("revisit", 599), ("response", None)}
    assert all(r.record_type == "response" for r in got if r.page_id % 3 == 0 or r.page_id == 599)


def test_damage_costs_only_the_records_it_touches():
    # The damage is made up: a flipped byte, lost bytes and foreign text between records.
    foreign = b"junk WARC/1. \x1f\x8b\x08"
    records = [record(i, "u", f"page {i}".encode() * 50) for i in range(6)]
    for pack in (member, bytes):
        parts = [pack(r) for r in records]
        broken = bytearray(parts[1])
        broken[len(broken) // 2] ^= 0xFF
        data = b"".join([parts[0], bytes(broken), parts[2], foreign, parts[3], EMPTY_MEMBER, parts[4][:-30], parts[5]])
        found = list(salvage(data))
        assert [f["warc-record-id"] for _, _, f in found if isinstance(f, dict)] == [f"<urn:page:{i}>" for i in (0, 2, 3, 5)]
        gaps = [(start, end) for start, end, f in found if isinstance(f, str)]
        assert sum(end - start for start, end in gaps) == len(parts[1]) + len(foreign) + len(parts[4]) - 30


def test_damage_in_a_member_of_several_records():
    # The damage is made up: a changed payload before packing, a member cut short, a wrong checksum.
    records = [record(i, "u", random.Random(i).randbytes(3000)) for i in range(6)]
    changed = records[2][:-9] + bytes([records[2][-9] ^ 1]) + records[2][-8:]
    whole = member(b"".join(records))
    cases = [(member(b"".join([*records[:2], changed, *records[3:]])), [0, 1, 3, 4, 5]),
             (whole[:len(whole) // 2 + 500], [0, 1, 2]), (whole[:-8] + b"\0" * 8, [0, 1, 2, 3, 4, 5])]
    for data, sound in cases:
        found = list(salvage(data + member(record(9, "u", b"last"))))
        assert [f["warc-record-id"] for _, _, f in found if isinstance(f, dict)] == [f"<urn:page:{i}>" for i in [*sound, 9]]
        assert [(start, end) for start, end, f in found if isinstance(f, str)] == [(0, len(data))]


def test_vector_links(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((40, 32))
    near = np.concatenate([base, base[:10] + 0.15 * rng.standard_normal((10, 32)), base[:1] * np.linspace(1, 2, 30)[:, None], base[3:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(near))
    for _ in near:
        group = np.minimum(group, np.where(linked, group[None], len(near)).min(axis=1))
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {i: (int(linked[i].sum()), int(group[i])) for i in range(len(near))} | {1000 + i: (0, 1000 + i) for i in range(len(odd))}
