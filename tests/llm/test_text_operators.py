"""Every text operator against a plain version of itself on small rows, odd ones among them.

All texts, ids, numbers and credentials here are made up for the tests.
"""

import base64
import gzip
import io
import random
import re
import tarfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatelog.llm import credentials, decontaminate, langid, licences, mixing, pii, repeats, simhash, topk, urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def words(n, seed, vocabulary=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_documents(spark):
    """NULLs in every column, empty and blank texts, a long one, repeated rows and columns with clashing names."""
    long = words(20_000, 5)
    rows = [(1, None, "en", "a", 0), (2, "", "en", "a", 0), (3, " \n\t", None, None, None), (None, "no id here", "en", "b", 10),
            (None, None, None, None, None), (4, long, "en", "b", len(long)), (5, "same text", "en", "b", 9), (5, "same text", "en", "b", 9)]
    clashing = ("pii_spans", "secret_spans", "language", "removed", "kept", "slot", "offset", "fingerprint", "key", "group")
    return spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("own") for c in clashing})


WITH_ALL_ROWS = {
    "personal data": pii.with_personal_spans,
    "masking": pii.mask_personal_data,
    "credentials": credentials.with_secret_spans,
    "language": lambda d: langid.with_language(d, langid.LanguageModel(None, {})),
    "repeats": repeats.without_repeats,
    "mixing": mixing.mixed,
    "contamination": lambda d: decontaminate.without_contaminated(d, d.sparkSession.createDataFrame([], "item_id long, text string")),
}


@pytest.mark.parametrize("name", WITH_ALL_ROWS)
def test_odd_and_missing_rows_are_kept(odd_documents, name):
    operator = WITH_ALL_ROWS[name]
    rows = operator(odd_documents)
    assert set(odd_documents.columns) <= set(rows.columns)
    assert Counter(r.doc_id for r in rows.collect()) == Counter(r.doc_id for r in odd_documents.collect())
    assert operator(odd_documents.limit(0)).count() == 0


def test_personal_data_needs_its_checksums():
    text = "a.b@mail.example.org, 10.0.0.256 10.0.0.25; 4539 1488 0343 6467! 4539 1488 0343 6468! +1 (017) 555-7713 GB82WEST12345698765432 GB83WEST12345698765432"
    assert [(s[0], text[s[1]:s[2]]) for s in pii.personal_spans(text)] == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (017) 555-7713"),
        ("iban", "GB82WEST12345698765432")]
    assert pii.mask("x 10.0.0.25 y") == "x <ip> y"


def test_account_numbers_before_upper_case_words():
    accounts = ["AT61 1904 3002 3457 3201", "BE68539007547034", "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947"]  # made up, as in bank manuals
    for after in (" EUR", " BIC GKCCBEBB", " EUROS", ", and", " " + accounts[1], ""):
        for account in accounts:
            found = pii.personal_spans("XX12 ABCD EFGH " + account + after)
            assert ("iban", 15, 15 + len(account)) in [s[:3] for s in found], account + after
            assert sum(s[0] == "iban" for s in found) == 1 + (accounts[1] in after)
    assert pii.mask(f"Pay {accounts[0]} EUR 5") == "Pay <iban> EUR 5"


def test_context_decides_on_weak_patterns():
    assert [s[0] for s in pii.personal_spans("phone 555-123-4567")] == ["local_phone"]
    assert pii.personal_spans("order 555-123-4567") == []


def test_emails_equal_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    r = random.Random(1)
    for _ in range(3000):
        text = "".join(r.choice("ab.@- é") for _ in range(30))
        assert [s[1:3] for s in pii.personal_spans(text) if s[0] == "email"] == [m.span() for m in plain.finditer(text)]


def test_credentials_under_layers_of_encoding():
    secret = 'token = "abcdefghijklmnop"'
    packed = base64.b64encode(gzip.compress(base64.b64encode(secret.encode()))).decode()
    text = f"x {packed} y %74oken%3Dabcdefghijklmnop \\u0074oken:abcdefghijklmnop"
    found = credentials.secret_spans(text)
    assert [s[0] for s in found] == ["assign"] * 3 and all(s[3] < 1 for s in found)
    assert text[found[0][1]:found[0][2]] == packed
    assert [s[:3] for s in credentials.secret_spans(secret)] == [("assign", 0, len(secret) - 1)]
    assert credentials.secret_spans("token: secret: abcdefghijklmnop") == []


def test_every_copy_of_an_encoded_credential_is_reported():
    secret = b"token = abcdefghijklmnop"  # made up
    for data in (secret, gzip.compress(secret, mtime=0), gzip.compress(gzip.compress(secret, mtime=0), mtime=0)):
        token = base64.b64encode(data).decode()
        text = f"{token} and {token} %41 {token}"
        assert [s[:3] for s in credentials.secret_spans(text)] == [("assign", m.start(), m.end()) for m in re.finditer(re.escape(token), text)]


def test_credentials_in_wrapped_base64():
    noise = random.Random(3).randbytes(150).hex().upper()
    plain = f"{noise[:50]} token = abcdefghijklmnop {noise}".encode()  # made up
    for data in (plain, gzip.compress(plain, mtime=0)):
        for width, ends in ((76, "\n"), (64, "\r\n"), (76, "\n  ")):
            token = base64.b64encode(data).decode()
            token = ends.join(token[i:i + width] for i in range(0, len(token), width))
            for before, after in (("", ""), ("data: ", "\nThe end."), ("above\ninternationalisation\n", "\n\nbelow")):
                found = credentials.secret_spans(before + token + after)
                assert ("assign", len(before), len(before + token), 0.8) in found, (width, ends, before)


def test_credentials_in_data_full_of_control_characters():
    secret = "Clé: token = abcdefghijklmnop\n"  # made up
    archive = io.BytesIO()
    with tarfile.open(fileobj=archive, mode="w") as tar:
        entry = tarfile.TarInfo("settings")
        entry.size = len(secret.encode())
        tar.addfile(entry, io.BytesIO(secret.encode()))
    for data in (*map(secret.encode, ("utf-16", "utf-16-le", "utf-16-be")), archive.getvalue()):
        for packed in (data, gzip.compress(data, mtime=0)):
            token = base64.b64encode(packed).decode()
            assert credentials.secret_spans(f"x {token} y") == [("assign", 2, 2 + len(token), 0.8)]


def test_credentials_behind_a_path_or_prefix():
    secret = b"token = abcdefghijklmnop, and more"  # made up
    for data in (secret, gzip.compress(secret, mtime=0), zlib.compress(secret)):
        token = base64.b64encode(data).decode()
        for before in ("https://example.com/x/", "a_", "id-", "ab/", "abc-", "one/two-three_", "/"):
            found = credentials.secret_spans(f"see {before}{token} now")
            assert [s[0] for s in found if s[2] == 4 + len(before + token)] and all(s[1] <= 4 + len(before) for s in found), (before, token)


def test_credentials_in_every_member_of_packed_data():
    members = [b"nothing here. ", b"still nothing. ", b"token = abcdefghijklmnop"]  # made up
    token = base64.b64encode(b"".join(gzip.compress(m, mtime=0) for m in members)).decode()
    assert [s[:3] for s in credentials.secret_spans(f"x {token}")] == [("assign", 2, 2 + len(token))]


def test_long_credentials_across_the_pieces_of_unpacked_data(monkeypatch):
    monkeypatch.setattr(credentials, "PIECE", 4096)
    monkeypatch.setattr(credentials, "OVERLAP", 256)
    r = random.Random(7)
    inner = base64.b64encode(gzip.compress(r.randbytes(9000).hex().upper().encode() + b" token = abcdefghijklmnop", mtime=0))  # made up
    for lead in (0, 3000, 4000, 4090):
        token = base64.b64encode(gzip.compress(b". " * (lead // 2) + inner + b". " * 3000, mtime=0)).decode()
        assert ("assign", 0, len(token)) in [s[:3] for s in credentials.secret_spans(token)], lead


def test_near_duplicate_groups_equal_brute_force(spark):
    r, prints = random.Random(2), []
    for _ in range(60):
        prints.append(r.getrandbits(64))
        for _ in range(r.randrange(4)):
            prints.append(prints[-1] ^ sum(1 << b for b in r.sample(range(64), r.randrange(7))))
    prints += prints[:5]
    for distance in (3, 4):
        parent = list(range(len(prints)))

        def root(i):
            while parent[i] != i:
                i = parent[i]
            return i
        for i, a in enumerate(prints):
            for j in range(i):
                if (a ^ prints[j]).bit_count() <= distance:
                    low, high = sorted((root(i), root(j)))
                    parent[high] = low
        signed = [(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)]
        hashed = spark.createDataFrame(signed, "doc_id long, fingerprint long")
        got = hashed.join(simhash.near_duplicate_groups(hashed, distance), "fingerprint").collect()
        assert {g.doc_id: g.component_id for g in got} == {i: root(i) for i in range(len(prints))}


def test_fingerprints_with_equal_leading_bits_are_split_into_small_groups(spark):
    r = random.Random(4)
    prints = sorted({(0xABCDEF0123 << 24 | r.getrandbits(24)) - (1 << 64) for _ in range(3000)})
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    whole, split = (simhash.fingerprint_links(rows, 4, most).collect() for most in (1 << 40, 200_000))
    variants = Counter()
    for p, lead, group in simhash.ball_groups(rows, 8, 2, 200_000).collect():
        spent = ((p % (1 << 64) >> 64 - lead) ^ group).bit_count()
        variants[lead, group] += len(simhash.flips(64 - lead, 2 - spent)) if spent < 2 else 1
    assert max(variants.values()) <= 200_000 and max(lead for lead, _ in variants) >= 40

    def groups(links):
        parent = {p: p for p in prints}

        def root(p):
            while parent[p] != p:
                p = parent[p]
            return p
        for a, b in links:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        return {p: root(p) for p in prints}
    close = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if (a ^ b).bit_count() <= 4]
    assert groups(split) == groups(whole) == groups(close)


def test_one_of_each_group_of_copies_stays(spark, odd_documents):
    text = words(300, 1)
    docs = documents(spark, [text, words(300, 2), text, text + " more", words(300, 3)])
    assert sorted(r.doc_id for r in simhash.keep_one_of_each_group(docs).collect()) == [0, 1, 4]
    kept = simhash.keep_one_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 1, 4, 5]


def test_benchmark_windows_equal_brute_force(spark):
    items = [words(40, 11), words(15, 12), "Short item of five", "one", None, "", words(13, 13)]
    texts = [words(50, 20) + " " + " ".join(items[0].split()[5:25]).upper(), words(90, 21), items[1] + "." + items[6], "Is SHORT item, of five!",
             "one", None, "", words(30, 22) + " " + " ".join(items[1].split()[:12])]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = [pattern.findall((t or "").lower()) for t in texts]
    windows = defaultdict(set)
    for n, item in enumerate(items):
        own = pattern.findall((item or "").lower())
        for i in range(len(own) - min(13, len(own)) + 1 if own else 0):
            windows[tuple(own[i:i + 13])].add(str(n))
    expected = {}
    for n, own in enumerate(split):
        hit, names = set(), set()
        for i in range(len(own)):
            for size in {len(w) for w in windows}:
                if i + size <= len(own) and (found := windows.get(tuple(own[i:i + size]))):
                    hit |= set(range(i, i + size))
                    names |= found
        expected[n] = (len(own), len(hit), sorted(names))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontaminate.contamination(documents(spark, texts), benchmark).collect()
    assert {g.doc_id: (g.n_words, g.n_hit, g["items"]) for g in got} == expected


def test_repeated_bytes_equal_brute_force(spark):
    shared, pattern = words(80, 31), "ab" * 300
    texts = [words(60, 32) + shared + words(60, 33), shared[37:] + words(50, 34), words(70, 35), pattern, "é" * 260 + words(40, 36), None, "",
             words(90, 37), words(90, 37), shared[:230], words(20, 38) + shared[90:330] + "x" + shared[10:260]]
    data = [(t or "").encode() for t in texts]
    marks = gone_bytes(data, 200)
    for n, row in enumerate(sorted(repeats.without_repeats(documents(spark, texts)).collect(), key=lambda r: r.doc_id)):
        assert row.kept == bytes(b for b, gone in zip(data[n], marks[n]) if not gone), n


def gone_bytes(data, length):
    """Marks for the bytes of each text that strings of this length cover which start at two places or more."""
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    marks = [bytearray(len(d)) for d in data]
    for d, mark in zip(data, marks):
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                mark[i:i + length] = b"\1" * length
    return marks


def test_repeated_bytes_across_chunks(spark):
    """Passages from a small pool, cut anywhere, in texts longer and shorter than the chunks that are compared."""
    r = random.Random(11)
    pool = ["".join(r.choice("abcd") for _ in range(r.randint(30, 150))) for _ in range(5)] + ["ab" * 60, "a" * 90]
    texts = ["".join(r.choice(pool)[r.randint(0, 20):][:r.randint(5, 150)] if r.random() < 0.6 else "".join(r.choice("abcd") for _ in range(40))
                     for _ in range(r.randint(0, 9))) for _ in range(40)]
    data = [t.encode() for t in texts]
    rows = repeats.without_repeats(documents(spark, texts), length=40, chunk=100).collect()
    kept = [bytes(b for b, gone in zip(d, mark) if not gone) for d, mark in zip(data, gone_bytes(data, 40))]
    assert [row.kept for row in sorted(rows, key=lambda row: row.doc_id)] == kept


def test_extra_columns_with_similar_names(spark):
    rows = spark.createDataFrame([(1, "http://a.net/x", "text", "s")], "doc_id long, url string, text string, source string")
    odd = rows.selectExpr("*", "'own' as best", "'own' as Host", "'own' as Slot", "1 as Offset", "'own' as Kept", "'own' as found")
    judged = urls.judge_urls(odd, spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")).first()
    assert (judged.best, judged.host, judged.verdict) == ("own", "a.net", "block")
    mixed = mixing.with_slots(odd).first().asDict()
    assert (mixed["slot"], mixed["offset"], mixed["best"]) == (0, 0, "own") and not {"Slot", "Offset"} & set(mixed)
    assert repeats.without_repeats(odd).first().kept == b"text"


def test_urls_equal_brute_force(spark):
    hosts, r = ["com", "example.com", "www.example.com", "a.net", "net", "xcom", "b.a.net"], random.Random(4)
    rules = sorted({(r.choice(hosts), r.choice(["/", "/e", "/en/", "/en/a", "/fr/"]), r.choice(["allow", "block"])) for _ in range(12)})
    rules = list({(h, p): (h, p, v) for h, p, v in reversed(rules)}.values())
    pages = [(i, f"http://{r.choice(hosts).upper()}{r.choice(['', '/', '/en', '/en/a?x', '/fr/#a', '/e/en/'])}") for i in range(80)]
    pages += [(80, None), (81, "no scheme"), (81, "no scheme"), (None, "http://example.com/en/")]
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string").withColumn("rule", F.lit("own")),
                          spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(pages)
    for row in got:
        rest = (row.url or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
        assert (row.host, row.path, row.rule, row.verdict) == (host.lower(), path, *(max(fits)[2:] if fits else (None, "allow")))


def test_licences_in_other_spelling(spark):
    mit = dict(licences.KNOWN)["MIT"]
    docs = documents(spark, ["Copyright (c) 2020 Jane Doe\n" + mit.upper().replace(" ", "  "), "text\nlicensed under the APACHE LICENCE version 2.0\nmore",
                             "Licensed under no terms", None, ""])
    found = licences.find_licences(docs, spark.createDataFrame(licences.KNOWN, "licence string, text string")).collect()
    assert {(f.doc_id, f.line, f.licence) for f in found} == {(0, 0, "MIT"), (1, 2, "Apache-2.0")}


def test_licences_below_any_copyright_line(spark):
    body = dict(licences.KNOWN)["MIT"]
    lines = ["© 2020 Jane Doe", "Copyright (c) Example Corporation", "Copyright 2020 Jane Doe\nAll rights reserved.", "(c) Example Corporation", "Copyright Jane Doe"]
    found = licences.find_licences(documents(spark, [f"{line}\n{body}" for line in lines] + [body.replace(" copyright notice", "\ncopyright notice")]),
                                   spark.createDataFrame(licences.KNOWN, "licence string, text string")).collect()
    assert sorted((f.doc_id, f.line, f.licence) for f in found) == [(i, 0, "MIT") for i in range(len(lines) + 1)]


def test_full_licence_texts_with_usual_headings(spark):
    known = licences.known_texts()
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "Unlicense"]
    mit = dict(licences.KNOWN)["MIT"].partition("\n")[2]
    texts = [max((text for name, text in known if name == n), key=len) for n in names] + ["The MIT License (MIT)\n\nCopyright (c) 2020 Jane\n" + mit, mit]
    found = licences.find_licences(documents(spark, texts), spark.createDataFrame(known, "licence string, text string")).where("line = 0").collect()
    assert {f.doc_id: f.licence for f in found} == dict(enumerate([*names, "MIT", "MIT"]))


def test_top_k_equals_brute_force(spark):
    r = random.Random(6)
    rows = [(i, [r.randrange(-9, 10) for _ in range(6)]) for i in range(300)] + [(i, [3, 3, 3, 3, 3, 3]) for i in range(300, 400)]
    rows += [(400, [0] * 6), (401, None), (None, [1] * 6), (402, [1, 2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    usable = [(i, v) for i, v in rows if i is not None and v]
    expected = set()
    for q, a in usable:
        if q % 20 == 0 or q == 402:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(b) == len(a))[:10]
            expected |= {(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)}
    assert {tuple(g) for g in topk.top_k(vectors.where("vec_id % 20 = 0 or vec_id = 402"), vectors).collect()} == expected


def dealt_out(blocks, weights, length):
    blocks, weights = np.array(blocks), np.array(weights) / sum(weights)
    clock = mixing.Clock(blocks, weights)
    parts = [mixing.span_slots(clock, weights, *span) for span in mixing.spans(blocks, weights, length)]
    return [np.concatenate(column) for column in zip(*parts)]


@pytest.mark.parametrize("weights", [[5.0, 3.3, 0.001, 1.0], [400.0] + [1.0] * 800, [900.0] + [1.0 + i / 1500 for i in range(1500)]])
def test_every_source_stays_within_a_block_of_its_exact_share(weights):
    total = 20_000
    share = np.array(weights) / sum(weights)
    blocks = np.ceil(share * total).astype(int) + 1  # none runs out before
    for length, most in ((1 << 20, 1), (1000, 2)):
        sources, _ = dealt_out(blocks, weights, length)
        for source in (0, 1, 2, len(weights) - 1):
            taken = np.cumsum(sources[:total] == source)
            assert np.abs(taken - share[source] * np.arange(1, total + 1)).max() < most


def test_every_block_is_dealt_out_once_and_in_order():
    r = random.Random(8)
    for length in (1, 7, 12, 5000):
        for _ in range(20):
            blocks = [r.randrange(1, 200) for _ in range(r.randrange(1, 12))]
            sources, numbers = dealt_out(blocks, [r.random() + 0.001 for _ in blocks], length)
            assert len(sources) == sum(blocks)
            assert all(numbers[sources == s].tolist() == list(range(n)) for s, n in enumerate(blocks))


def test_held_out_languages_are_told_apart(spark, sf001):
    found = langid.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert langid.LanguageModel(None, {}).predict("text") == ("und", 0.0)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    import xxhash
    text = "A b\tc  D e f é"
    own = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 4]).encode(), 42) for i in range(len(own) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) % 2 ** 64 == expected
    assert simhash.fingerprint("one two", 4) % 2 ** 64 == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


def test_pipeline_on_odd_documents(spark, data_root):
    import corpus_pipeline
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), f"{data_root}/odd").count() == 0, name
    result = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert result.columns == [*docs.columns, "slot", "offset"]
    assert 0.8 * docs.count() < result.count() < docs.count()
    assert result.where("text is null").count() == 0
