"""The reports on whole tables against plain versions of what they count, on tables with NULLs, copies and odd texts."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from gatelog.llm import credentials, decontaminate, pii, repeats, simhash, topk, urls


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}


def listed(spans, kinds):
    """Kind, start and end of all spans as the reports join them."""
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted((s, kinds.index(k), k, e) for k, s, e in spans))


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, odd_dir, texts):
    kinds = ["email", "ip", "card", "phone"]
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    for row in pii.personal_data_report(spark, odd_dir).collect():
        found = [(k, m.start(), m.end()) for k, (pattern, holds) in rules.items() for m in re.finditer(pattern, texts[row.doc_id]) if holds(m[0])]
        counts = Counter(k for k, _, _ in found)
        assert [row[f"n_{k}"] for k in kinds] == [counts[k] for k in kinds] and row.base_sha256 == sha(listed(found, kinds)), row.doc_id
        assert set(listed(found, kinds).split(",")) - {""} <= set(row.spans.split(","))


def test_credentials(spark, odd_dir, texts):
    kinds = ["assign", "access", "hex"]
    rules = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16)}
    for row in credentials.secrets_report(spark, odd_dir).collect():
        found = [(k, m.start(), m.end()) for k, (pattern, holds) in rules.items() for m in re.finditer(pattern, texts[row.doc_id]) if holds(m)]
        counts = Counter(k for k, _, _ in found)
        assert [row[f"n_{k}"] for k in kinds] == [counts[k] for k in kinds] and row.base_sha256 == sha(listed(found, kinds)), row.doc_id
        assert set(listed(found, kinds).split(",")) - {""} <= set(row.spans.split(","))


def test_benchmark_passages(spark, odd_dir, texts):
    pattern, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), defaultdict(set)

    def words(text):
        return pattern.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    for item in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect():
        own = words(item.text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[i:i + 13])].add(str(item.item_id))
    sizes = {len(w) for w in windows}
    for row in decontaminate.benchmark_contamination(spark, odd_dir).collect():
        own, hit, items = words(texts[row.doc_id]), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if found := windows.get(tuple(own[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(own), len(hit), len(items), sha(",".join(sorted(items)))), row.doc_id
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_repeated_passages(spark, odd_dir, texts):
    data = {doc_id: text.encode() for doc_id, text in texts.items()}
    starts = Counter(hash(d[i:i + 200]) for d in data.values() for i in range(len(d) - 199))
    for row in repeats.repeated_passage_report(spark, odd_dir).collect():
        text = data[row.doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if starts[hash(text[i:i + 200])] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (len(text), sum(gone), len(re.findall(b"\1+", gone)), sha(kept)), row.doc_id


def test_near_duplicates(spark, odd_dir, texts):
    prints = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3) if words else 0)]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = {doc_id: doc_id for doc_id in prints}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_report(spark, odd_dir).collect()} == {
        doc_id: (f"{prints[doc_id]:016x}", least[doc_id]) for doc_id in prints}


def test_nearest_embeddings(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = {r.vec_id: np.floor(1024 * np.array(r.embedding, float)).astype(np.int64) for r in rows
               if r.embedding is not None and None not in r.embedding and np.isfinite(np.array(r.embedding, float)).all()}
    expected = set()
    for query in (v for v in vectors if v % 100 == 0):
        scores = sorted((-int(vectors[query] @ vectors[v]), v) for v in vectors if v != query and len(vectors[v]) == len(vectors[query]))
        expected |= {(query, rank, v, -score) for rank, (score, v) in enumerate(scores[:10], 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in topk.nearest_embeddings(spark, odd_dir).collect()} == expected


def test_page_urls(spark, odd_dir):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url").collect()}
    for row in urls.page_url_verdicts(spark, odd_dir).collect():
        host, path = re.match(r"([^/?#]*)([^?#]*)", (pages[row.page_id] or "").partition("://")[2]).groups()
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        best = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, best) and (best is None or row.verdict == rules[best]), row.page_id
