"""The corpus operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from creditdrift.llm import lines, mixing, packing, personal, rules, similar_texts, similar_vectors, storage, token_files, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, source string, keep string, line string"


def invented(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 9))) for _ in range(n))


def made_up_documents() -> list[tuple]:
    """Invented texts with near copies, repeats, shared lines, odd characters, nulls and a very long text."""
    base = invented(1, 120)
    texts = [base, base, base.replace(" a", " zz", 1), base + " more words", invented(2, 12_000), None, None, "", "   ", "one two"]
    texts += [f"{invented(k, 40)}\n  A Shared LINE \n\n{invented(k + 50, 9)}" for k in range(10, 22)]
    texts += [f"{invented(k, 30)}\nshared by few\n" for k in range(70, 75)]
    texts += ["a   b  \n \n c ", "ends with spaces   ", "it's <|endoftext|> é　 x", "a b c d e f g h " * 5, "\x0bv\x0c| # $ $"]
    return [(k, t, ("s1", "s2", "é", None)[k % 4] if k % 3 else "s1", "kept", "clash") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in made_up_documents()}


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_token_files_round_trip(spark, docs, texts, tokenizer, tokenizer_file):
    path = storage.new_folder(spark, "test")
    token_files.write_token_files(docs, path, tokenizer_file)
    start, want = 0, []
    for k, t in sorted(texts.items()):
        ids = [*tokenizer.encode(t, add_special_tokens=False).ids, 0]
        want.append((k, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_files.id_checksums(token_files.read_token_files(spark, path)).collect())) == want


def test_packing_fills_sequences_without_gaps(docs, texts, tokenizer, tokenizer_file):
    rows = packing.pack_documents(docs, tokenizer_file).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        assert crc(ids[r.start : r.start + r.length]) == r.ids_crc32
        by_doc[r.doc_id].append((r.piece, r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == texts.keys()
    for pieces in by_doc.values():
        assert all(n == 1024 for _, _, n in sorted(pieces)[1:])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_fullest_combination_equals_brute_force():
    r = random.Random(3)
    for _ in range(200):
        stock = Counter(r.randint(1, 12) for _ in range(r.randint(0, 8)))
        sums = {0}
        for length in stock.elements():
            sums |= {s + length for s in sums}
        room = r.randint(0, 40)
        chosen = packing.fullest(stock, room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert not Counter(chosen) - stock


def test_shared_lines_equal_a_plain_count(docs, texts):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate({65 + i: 97 + i for i in range(26)})

    found = defaultdict(set)
    for k, t in texts.items():
        for line in t.split("\n"):
            found[key(line)].add(k)
    got = {r.doc_id: r for r in lines.without_shared_lines(docs).collect()}
    for k, t in texts.items():
        kept = [x for x in t.split("\n") if not key(x) or len(found[key(x)]) < 10]
        assert (got[k].n_lines, got[k].n_dropped, got[k].text, got[k].keep) == (t.count("\n") + 1, t.count("\n") + 1 - len(kept), "\n".join(kept), "kept")
    assert sum(r.n_dropped for r in got.values()) >= 12


def test_first_occurrence_of_shared_lines_stays(spark):
    # Invented texts: twelve copies of one, a line that all share, and a repeated row.
    copied = "first made-up line\nsecond made-up line\nfirst made-up line"
    rows = [(k, copied) for k in range(5, 17)] + [(k, f"own {k}\nFirst made-up line") for k in range(20, 32)] + [(5, copied)]
    want = {5: "first made-up line\nsecond made-up line", **{k: "" for k in range(6, 17)}, **{k: f"own {k}" for k in range(20, 32)}}
    got = lines.without_shared_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), keep_first=True).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted([*want.items(), (5, want[5])])


def test_first_occurrence_is_found_across_ranges_and_batches(spark):
    # Few different lines over many ranges, so that most of them run on from one range to the next.
    r = random.Random(4)
    texts = {k: "\n".join(r.choice("abcd") for _ in range(3)) for k in range(400)}
    seen, want = set(), {}
    for k, t in texts.items():
        want[k] = "\n".join(x for x in t.split("\n") if not (x in seen or seen.add(x)))
    for size in ("7", "10000"):
        before = {s: spark.conf.get(s) for s in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.adaptive.coalescePartitions.enabled")}
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            got = lines.without_shared_lines(spark.createDataFrame([*texts.items()], "doc_id bigint, text string"), keep_first=True)
            assert {x.doc_id: x.text for x in got.collect()} == want
        finally:
            for name, value in before.items():
                spark.conf.set(name, value)


def test_similar_texts_equal_all_pairs(docs, texts):
    def runs(t):
        w = WORD.findall(t)
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {k: runs(t) for k, t in texts.items()}
    linked = {a: {b for b in sets if a != b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])} for a in sets}
    got = {r.doc_id: r for r in similar_texts.link_texts(docs).collect()}
    assert {k: r.n_links for k, r in got.items()} == {k: len(v) for k, v in linked.items()}
    assert [got[k].class_id for k in (0, 1, 2, 3, 5)] == [0, 0, 0, 0, 5]
    kept = {r.doc_id for r in similar_texts.without_similar_texts(docs).collect()}
    assert kept == texts.keys() - {1, 2, 3}


def test_vectors_of_every_length_are_compared(spark):
    # One long vector among many short ones, a near pair of another length, and more short ones than are compared at once.
    r = np.random.default_rng(2)
    base = r.normal(size=(400, 16))
    pair = r.normal(size=24)
    vectors = [*base, *(base + r.normal(size=base.shape) * 0.01), r.normal(size=17), pair, pair * 1.5 + 0.001]
    rows = [(k, [float(x) for x in v], 1) for k, v in enumerate(vectors)]
    got = {x.vec_id: x for x in similar_vectors.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert all(got[k].n_links >= 1 and got[k + 400].component_id == got[k].component_id for k in range(400))
    assert [got[k].n_links for k in (800, 801, 802)] == [0, 1, 1]


def test_similar_vectors_equal_all_pairs(spark):
    r = np.random.default_rng(1)
    base = r.normal(size=(40, 16))
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(np.vstack([base, base + r.normal(size=base.shape) * 0.05, base[:3]]))]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, [None] * 16, 1), (504, rows[0][1], None), (505, [float("inf")] * 16, 0)]
    got = {x.vec_id: x for x in similar_vectors.link_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")).collect()}
    x = np.array([v for _, v, _ in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([label for _, _, label in rows])
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels[None, :])
    assert [got[k].n_links for k in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k in range(500, 506))


def test_archive_restores_every_record(spark):
    long, other = "<p>made-up page</p>" * 10, "é" * 60
    pages = [(3, "http://x/3", long), (1, "http://x/1", long), (2, None, "short"), (4, "u", "short"), (5, "u", None), (6, "u", other), (7, "u", long)]
    path = storage.new_folder(spark, "test")
    warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    kinds = {r.page_id: (r.record_type, r.refers_to) for r in warc.read_records(spark, path).collect()}
    assert kinds == {3: ("revisit", 1), 7: ("revisit", 1), **{k: ("response", None) for k in (1, 2, 4, 5, 6)}}
    assert warc.read_payloads(spark, path).count() == 4
    for r in warc.restore_records(spark, path).collect():
        head, _, block = r.record.partition("\r\n\r\n")
        assert int(re.search(r"\r\nContent-Length: (\d+)", head)[1]) == len(block.encode())
        html = dict((p, h or "") for p, _, h in pages)[r.page_id]
        assert f"sha256:{hashlib.sha256(html.encode()).hexdigest()}" in head
        assert block.partition("\r\n\r\n")[2] == (html if kinds[r.page_id][0] == "response" else "")


def test_exported_archive_reads_like_its_records(spark, tmp_path):
    # Made-up pages; their text looks like the border between two records.
    pages = [(k, f"http://x/{k}", text) for k, text in enumerate(["a\r\n\r\nWARC/1.1\r\n" * 9, "é\n" * 80, "", None, "é\n" * 80])]
    path = storage.new_folder(spark, "test")
    warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    warc.export_warc(spark, path, str(tmp_path / "warc"))
    found = []
    for file in (tmp_path / "warc").glob("part-*"):
        data = file.read_bytes()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            n = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
            assert head.startswith(b"WARC/1.1\r\n") and rest[n : n + 4] == b"\r\n\r\n"
            found.append((head + b"\r\n\r\n" + rest[:n]).decode())
            data = rest[n + 4 :]
    assert sorted(found) == sorted(r.record for r in warc.restore_records(spark, path).collect()) and len(found) == len(pages)


def test_quality_measurements_and_ablations(docs, texts):
    ledger = rules.apply_policy(rules.ledger(docs)).cache()
    got = {r.doc_id: r for r in ledger.collect()}
    for k, t in texts.items():
        w = WORD.findall(t)
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        n = Counter(windows)
        covered = {j for i, x in enumerate(windows) if n[x] > 1 for j in range(i, i + 8)}
        full = [x for x in t.split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(full) - len(set(full)), len(covered))
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        assert not (r.base_failed and r.kept)
    counted = {r.rule: (r.n_failed, r.n_only) for r in rules.ablations(ledger).collect()}
    bit = rules.mask(("few_words",))
    assert counted["few_words"] == (sum(bool(r.failed & bit) for r in got.values()), sum(r.failed == bit for r in got.values()))


def test_personal_data_is_confirmed(spark):
    # Made-up addresses and numbers; the card and account numbers are public test numbers.
    cases = {
        "": "",
        "x a@b.c_d@e.f y@z": "email:2:7,email:7:13",
        "é 1.2.3.4.5 300.1.1.1 0001.2.3.4": "ip:2:9,ip:22:32",
        "4111 1111 1111 1111 and 4111 1111 1111 1112": "card:0:19",
        "call +1 (555) 123-4567-": "phone:5:22",
        "IBAN DE89 3704 0044 0532 0130 00, not DE88 3704 0044 0532 0130 00": "account:5:32",
        "DE89 3704 0044 0532 0130 00 Please": "account:0:27",
        "DE89 3704 0044 0532 0130 00 EUR 100": "account:0:27",
        "GB82WEST12345698765432 12 NO93 8601 1117 947 DE89370400440532013000": "account:0:22,account:26:44,account:45:67",
        "DE89 3704 0044 0532 0130 001": "",
        "ssn 123-45-6789": "social:4:15",
        "number 123-45-6789": "",
        "SSN: 123-45-6789, 987-65-4321": "social:5:16,social:18:29",
        "123-45-6789 (SSN)": "social:0:11",
        "ssn" + "." * 38 + "123-45-6789" + "." * 38 + "ssn": "",
        "ssn" + "." * 37 + "123-45-6789": "social:40:51",
        "9" * 20_000 + "a" * 20_000: "",
    }
    rows = [(k, t) for k, t in enumerate([*cases, None])]
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    want = [*cases.values(), ""]
    for r in found:
        spans = [s for part in (r.email, r.ip, r.card, r.phone, r.added) for s in part]
        assert ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans) == want[r.doc_id]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def n_digits(match: str) -> int:
    return sum(c in "0123456789" for c in match)


#: Kinds of personal data with their pattern and check, written as plainly as can be.
PLAIN_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= n_digits(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= n_digits(m) <= 15),
}


def test_personal_data_equals_a_plain_search(spark):
    # Random texts of made-up pieces, of which many nearly form an address or a number.
    r = random.Random(5)
    pieces = ["1", "25", "255", "256", "0", "4111", "1111", "4111 1111 1111 1111", "+1", "+", "@", "a@b", ".", ".", "-", " ", "(", ")", "c", "é", "%", "\n"]
    numbers = ["1", "25", "256", "0", "10.2", "555", ".", ".", "+1", " ", "-", "x"]
    rows = [(k, "".join(r.choice(numbers if k % 2 else pieces) for _ in range(r.randint(0, 30)))) for k in range(3000)]
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string").repartition(8)).collect()
    counts = Counter()
    for row in found:
        for kind, (pattern, passes) in PLAIN_KINDS.items():
            want = [m.span() for m in re.finditer(pattern, rows[row.doc_id][1]) if passes(m[0])]
            assert [(s.start, s.end) for s in row[kind]] == want, (kind, rows[row.doc_id])
            counts[kind] += len(want)
    assert len(found) == len(rows) and min(counts[kind] for kind in PLAIN_KINDS) > 20


def plain_targets(sizes: dict) -> dict:
    """One and a half times all words, shared by weight; what a source can't take more than twice goes to the others."""
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, total = set(), 1.5 * sum(sizes.values())
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        share = {s: 2 * sizes[s] if s in full else left * w / sum(v for t, v in weights.items() if t not in full) for s, w in weights.items()}
        over = {s for s in sizes if s not in full and share[s] > 2 * sizes[s]}
        if not over:
            return share
        full |= over


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix(docs, block_words=500).collect()
    sizes, taken, target, largest = Counter(), Counter(), {}, Counter()
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id])) and r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    assert len(rows) == len(texts)
    assert target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    times = Counter()
    for r in mixing.mixed_documents(docs).collect():
        assert (r.text or "") == texts[r.doc_id]
        times[r.doc_id] += 1
    again = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert times == Counter({k: r.taken // r.size for k, r in again.items() if r.taken})


def test_columns_named_like_the_operators_own_stay(spark, texts):
    names = ["size", "source_size", "target", "taken", "whole", "shard", "shard_again", "ticket", "block", "left", "words", "turn", "source_no"]
    names += ["_key", "_id", "_keep", "_lines", "_kept", "doc_key", "n_lines", "n_dropped", "line", "pos", "score", "_score", "id", "component", "first"]
    rows = [(k, t, "s", *[f"{n}{k}" for n in names]) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    for operator in (
        mixing.mixed_documents,
        lines.with_first_lines,
        similar_texts.without_similar_texts,
        lambda d: toxicity.without_toxic_texts(d, toxicity.learn([])),
    ):
        out = operator(docs)
        assert out.columns == docs.columns
        found = out.collect()
        assert found and all(r[n] == f"{n}{r.doc_id}" for r in found for n in names)
    assert mixing.mix(docs).columns == [c for c in docs.columns if c not in mixing.ADDED] + list(mixing.ADDED)


def test_pipeline_keeps_clean_documents_and_packs_all_of_them(spark, tmp_path):
    import corpus_pipeline

    # Invented texts: one in five has an invented insult, and some are near copies of others.
    def text(k):
        bad = " zorgface quimpel " if k % 5 == 0 else " "
        return invented(k, 80) + bad + invented(k + 9_000, 80)

    texts = {k: text(k) for k in range(400)} | {400 + k: text(5 * k + 1) + " more" for k in range(20)} | {900: None}
    spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([(k, 1, int(k < 400 and k % 5 == 0)) for k in texts if k % 2], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    clean = {k for k in range(400) if k % 5} | {400 + k for k in range(20)}
    assert len(kept - clean) <= 4
    assert len(clean - {400 + k for k in range(20)} - kept) <= 4  # of near copies, the first one stays
    places = defaultdict(list)
    for r in pieces:
        places[r.sequence_id].append((r.offset, r.length))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 1024


def test_quotas_stay_exact(spark):
    given = [100, 7, 0, 3000]
    shards = [r.quotas for r in mixing.split_quotas(spark.createDataFrame([(given,)], "quotas array<bigint>"), 3).collect()]
    assert len(shards) == 8 and [sum(q) for q in zip(*shards)] == given
    assert max(map(sum, shards)) - min(map(sum, shards)) <= 1


def test_toxic_texts_are_recognised():
    # Invented insults, among invented words.
    def text(k, bad):
        return invented(k, 60) + (f" {("zorgface", "quimpel")[k // 6 % 2]} " if bad else " ") + invented(k + 9_000, 60)

    model = toxicity.learn([(text(k, k % 3 == 0), int(k % 3 == 0)) for k in range(600)])
    right = sum((model.score(text(k, k % 3 == 0)) >= 0.5) == (k % 3 == 0) for k in range(1_000, 1_300))
    assert right >= 285
    assert 0 <= model.score("") < 0.5
    assert toxicity.learn([]).score("anything") < 0.5


def test_scores_keep_the_share_of_toxic_texts(spark):
    # Made-up texts that say nothing about their label: the share of toxic ones, a tenth, is all there is to learn.
    docs = spark.range(2_000).selectExpr("id AS doc_id", "'the same invented words' AS text")
    labels = spark.range(2_000).selectExpr("id AS doc_id", "int(id % 10 = 0) AS toxic")
    assert toxicity.learn_from(docs, labels, sample=100).score("the same invented words") == pytest.approx(0.1, abs=0.04)


def test_operators_accept_empty_tables(spark, tokenizer_file):
    empty = spark.createDataFrame([], DOCS)
    assert packing.pack_documents(empty, tokenizer_file).isEmpty()
    assert lines.without_shared_lines(empty).isEmpty()
    assert similar_texts.without_similar_texts(empty).isEmpty()
    assert mixing.mixed_documents(empty).isEmpty()
    assert similar_vectors.link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).isEmpty()
