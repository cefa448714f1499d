"""Each operator against a plain version of its definition, on small rows.

All texts are invented; addresses and numbers in them belong to nobody.
"""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import archives, contamination, jobs, language, packing, passages, personal, quality, simhash, suffixes, webtext

R = random.Random(5)
WORDS = ["".join(R.choice("abcdeéñ") for _ in range(R.randint(1, 7))) for _ in range(400)]


def prose(n):
    return " ".join(R.choice(WORDS) for _ in range(n))


SHARED = prose(60)
LONG = prose(5000)
TEXTS = [
    None, "", " \n ", "one", prose(19), SHARED, SHARED, prose(30) + " " + SHARED + "\n" + prose(9), SHARED.replace(" ", "  ") + " end",
    LONG, LONG.replace(WORDS[3], "changed"), "a" * 900, "x y " * 300, prose(20) + " " + SHARED[20:], "😀 " + SHARED[:-30],
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with further columns whose names the operators use inside."""
    rows = [(i, t, "en", "src", "clash", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string, start long").repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        simhash.near_duplicates(none), passages.without_repeats(none), suffixes.without_repeats(none), packing.packed(none),
        quality.judged(none, labels), contamination.leaked_items(none, items), language.with_language(none, declared=F.col("lang")), personal.redacted(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_near_duplicates(docs):
    def mark(text):
        words = (text or "").encode().lower().split()
        n = min(4, len(words))
        hashes = [xxhash.xxh64(b" ".join(words[i : i + n]), seed=42).intdigest() for i in range(len(words) - n + 1)] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [mark(t) for t in TEXTS]
    group = list(range(len(marks)))
    for _ in marks:
        for i, a in enumerate(marks):
            group[i] = min(group[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 4)
    got = by_id(simhash.near_duplicates(docs))
    assert {k: (r["fingerprint"] % 2**64, r["component_id"]) for k, r in got.items()} == dict(enumerate(zip(marks, group)))
    assert sorted(r["doc_id"] for r in simhash.without_near_duplicates(docs).collect()) == sorted(set(group))


def test_fingerprint_links_are_complete_with_deep_trees(spark):
    seeds = [R.getrandbits(64) for _ in range(150)]
    near = [s ^ sum(1 << b for b in R.sample(range(64), R.randint(1, 5))) for s in seeds for _ in range(4)]
    values = np.unique(np.array(seeds + near, np.uint64))
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = [(r["u"] % 2**64, r["v"] % 2**64) for r in simhash.fingerprint_links(prints, 4, leaf=10).collect()]
    assert all((u ^ v).bit_count() > 0 for u, v in links)

    def groups(pairs):
        root = {int(v): int(v) for v in values}

        def top(x):
            while root[x] != x:
                x = root[x]
            return x

        for u, v in pairs:
            root[max(top(u), top(v))] = min(top(u), top(v))
        return {v: top(v) for v in root}

    pairs = [(int(a), int(b)) for i, a in enumerate(values) for b in values[:i] if (int(a) ^ int(b)).bit_count() <= 4]
    assert groups(links) == groups(pairs)


def test_repeated_passages(docs):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    got = by_id(passages.without_repeats(docs.unionAll(docs.where("doc_id = 5")), size=20))
    assert {k: (r["n_words"], r["n_removed"], r["kept"]) for k, r in got.items()} == want


@pytest.mark.parametrize("crowd", [suffixes.CROWD, 1])
def test_repeated_strings(docs, monkeypatch, crowd):
    monkeypatch.setattr(suffixes, "CROWD", crowd)
    data = [(t or "").encode() for t in TEXTS]
    count = Counter(d[i : i + 100] for d in data for i in range(len(d) - 99))
    want = {}
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 99):
            if count[d[i : i + 100]] > 1:
                gone[i : i + 100] = True
        want[k] = (len(d), int(gone.sum()), bytes(b for b, g in zip(d, gone) if not g))
    got = by_id(suffixes.without_repeats(docs, size=100))
    assert {k: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for k, r in got.items()} == want


def test_quality_keeps_good_texts_and_finds_junk(spark):
    junk = lambda: "### ".join(R.choice(WORDS) for _ in range(60))
    rows = [(i, junk() if i % 5 == 0 else prose(60), "en") for i in range(4000)] + [(4000, None, None), (4001, "", "en")]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 4000)], "doc_id long, quality int")
    got = by_id(quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels))
    good = [got[i]["kept"] for i in range(4000) if i % 5]
    assert sum(good) >= 0.98 * len(good)
    assert not any(got[i]["kept"] for i in range(0, 4000, 5))
    assert got[4000]["kept"] and got[4000]["n_words"] == 0
    assert quality._chance(0, 100, 0.03) == pytest.approx(0.97**100)


def test_quality_filters_languages_with_few_labels(spark):
    rows = [(i, "### ".join(R.choice(WORDS) for _ in range(60)) if i % 10 == 0 else prose(60), lang) for i, lang in enumerate(["en", "de", "fr", "es"] * 350)]
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i, *_ in rows], "doc_id long, quality int")
    got = by_id(quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels))
    assert {k for k, r in got.items() if not r["kept"]} == set(range(0, 1400, 10))


def test_languages_and_noise(spark):
    tongues = {"aa": "bdgou ", "bb": "klmei ", "cc": "prsta "}
    text = lambda letters, n=300: "".join(R.choice(letters) for _ in range(n))
    rows = [(f"{k}{i}", text(v), k, f"{k}.example") for k, v in tongues.items() for i in range(40)]
    rows += [("wrong", text(tongues["aa"]), "bb", "aa.example"), ("short", "o", None, "aa.example"), ("none", None, "aa", None), ("blank", "12 !", "aa", None)]
    rows += [("noise", "".join(chr(R.randint(0x3400, 0x9000)) for _ in range(300)), None, None)]
    df = spark.createDataFrame(rows, "id string, text string, lang string, host string")
    found = language.with_language(df, declared=F.col("lang"), host=F.col("host"))
    got = {r["id"]: r["identified"] for r in found.collect()}
    assert all(got[f"{k}{i}"]["language"] == k for k in tongues for i in range(40))
    assert got["wrong"]["language"] == "aa" and got["short"]["language"] == "aa"
    assert not any(got[k]["accepted"] for k in ("none", "blank", "noise"))


def test_rare_and_undeclared_languages_are_kept(spark):
    text = lambda letters: "".join(R.choice(letters) for _ in range(300))
    rows = [(i, text("bdgou "), "aa") for i in range(40)] + [(100 + i, text("αειοςτν "), "el") for i in range(3)]
    df = spark.createDataFrame([*rows, (200, "12 !", None), (201, None, None)], "id long, text string, lang string")
    got = {r["id"]: r["identified"] for r in language.with_language(df, declared=F.col("lang")).collect()}
    assert [got[100 + i]["language"] for i in range(3)] == ["el"] * 3
    got = {r["id"]: r["identified"]["accepted"] for r in language.with_language(df).collect()}
    assert [k for k, accepted in got.items() if not accepted] == [200, 201]


def test_leaked_items(spark):
    item = prose(40)
    changed = item[:50] + "xy" + item[54:]
    rows = [(1, "A " + item.upper() + " b"), (2, changed.replace(" ", "\n ")), (3, prose(80)), (4, None), (5, item[: len(item) // 2])]
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = contamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert {(r["doc_id"], r["item_id"]): r["edits"] > 0 for r in found.collect()} == {(1, 7): False, (2, 7): True}


def test_short_items_and_items_without_an_id_are_found(spark):
    long = prose(40)
    items = spark.createDataFrame([(1, "Two  plus two"), (None, long), (None, "cat"), (4, "東京"), (5, " ")], "item_id long, text string")
    texts = ["is two plus\ntwo four?", "two plus twofold", f"a {long} b", "The cat.", "concatenate cats", "私は東京にいる", "two plus two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contamination.leaked_items(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"] or 0, r["edits"]) for r in found) == [(0, 1, 0), (2, 0, 0), (3, 0, 0), (5, 4, 0), (6, 1, 0)]
    held = docs.where(contamination.holds_items(F.col("text"), items)).collect()
    assert sorted(r["doc_id"] for r in held) == [0, 2, 3, 5, 6]


def test_edits_equal_the_plain_distance():
    for _ in range(200):
        a, b = ("".join(R.choice("abc") for _ in range(R.randint(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a):
            last, row = row, [i + 1]
            for j, y in enumerate(b):
                row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
        assert contamination.edits(a, b) == min(row)


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A  title</h1><p>First &amp; <b>best</b><br>line<p>Short.</p>
    <div class="share">Share</div></article><section id="comments"><p>Nice post, thank you all very much for it</p></section>
    <aside>More</aside><form>Send</form><footer>&copy; me</footer>"""
    assert webtext.main_text(page) == "A title\nFirst & best line\nShort."
    assert webtext.main_text(None) == webtext.main_text("<nav>x</nav>") == ""
    plain = f"<body><div><a>a</a><a>b</a><a>c</a></div><div><p>{SHARED}</p><p>{SHARED}</p><p>End.</p></div>"
    assert webtext.main_text(plain) == f"{SHARED}\n{SHARED}\nEnd."


def test_left_out_end_tags_close_their_elements():
    menu = "<li><a>x</a>" * 300
    assert webtext.main_text(f"<body><nav><ul>{menu}</ul></nav><article><p>{SHARED}</article>") == SHARED
    assert webtext.main_text("<article><p class='notice'>We note<p>One<p>Two</article>") == "One\nTwo"
    assert webtext.main_text("<article><table><tr><td class='ad'>Buy<td>One<tr><td>Two</table><dl><dt class='ad'>x<dd>Three</dl></article>") == "One\nTwo\nThree"
    assert webtext.main_text(f"<html><head><title>T</title><body><p>{SHARED}") == SHARED


def test_names_of_wrappers_do_not_hide_the_text():
    for name in ("content has-sidebar", "post no-comments", "related-work", "with-share"):
        assert webtext.main_text(f"<body><div class='{name}'><p>{SHARED}</p><p>End.</p></div>") == f"{SHARED}\nEnd."
    assert webtext.main_text(f"<div class='sidebar'><ul><li>Menu</ul><article><p>{SHARED}</p></article></div>") == SHARED
    assert webtext.main_text(f"<article class='has-comments'><p>{SHARED}</p></article><article class='comment'>Nice</article>") == SHARED
    for name in ("cookie-notice", "site-footer", "ads", "related-posts", "comment-list", "share_buttons", "reader-comments", "user_comments"):
        assert webtext.main_text(f"<article><p>{SHARED}</p><div id='{name}'>No</div></article><div class='{name}'><article>No</article></div>") == SHARED


def test_text_around_left_out_elements_stays_one_line():
    for inside in ("<noscript><p>No</p></noscript>", "<select><option>No<option>No</select>", "<span class='share'><ul><li>No</li></ul></span>"):
        assert webtext.main_text(f"<article><p>Text before {inside} and after</p><p>End.</p></article>") == "Text before and after\nEnd."


def test_short_paragraphs_in_divisions_of_their_own_stay():
    for sizes in ((800, 700, 650, 90, 60), (800, 90), (60, 800, 20, 700)):
        lines = ["x" * n for n in sizes]
        page = "".join(f"<div>{line}</div>" for line in lines)
        assert webtext.main_text(f"<body><div><a>a</a><a>b</a></div><div>{page}</div></body>") == "\n".join(lines)


def test_packing_places_every_token_once(docs):
    folder = os.environ["TOKENIZER_DIR"]
    encode = packing.load_encoder(f"{folder}/byte_bpe_50k.json")
    rows = packing.packed(docs, tokenizer=f"{folder}/byte_bpe_50k.tiktoken", keep_ids=True).collect()
    for k, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["start"])
        assert [i for r in pieces for i in r["ids"]] == [*encode(text or ""), 1]
        assert [r["start"] for r in pieces] == list(np.cumsum([0] + [r["length"] for r in pieces])[:-1])
        assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in pieces)
    for sequence in {r["sequence_id"] for r in rows}:
        inside = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [o for o, _ in inside] == list(np.cumsum([0] + [n for _, n in inside])[:-1]) and sum(n for _, n in inside) <= 2048


def test_pipeline_returns_the_tokens(spark, docs):
    encode = packing.load_encoder(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    rows = corpus_pipeline.packed_sequences(spark, docs.where("doc_id = 5"), "").collect()
    assert [i for r in sorted(rows, key=lambda r: r["start"]) for i in r["ids"]] == [*encode(SHARED), 1]


def test_both_tokenizer_files_agree_on_special_text():
    folder = os.environ["TOKENIZER_DIR"]
    a, b = (packing.load_encoder(f"{folder}/byte_bpe_50k.{kind}") for kind in ("json", "tiktoken"))
    for text in ["", "a <|endoftext|> b", "  two  spaces \n\n x", "😀é'll 123", *filter(None, TEXTS[:9])]:
        assert list(a(text)) == list(b(text))


def test_cutting_patterns_meet_the_demand():
    sizes, demand = np.array([30, 45, 70, 128]), np.array([97, 610, 395, 211])
    patterns, times = packing.cutting_patterns(sizes, demand, 256)
    assert (times @ patterns == demand).all() and (patterns @ sizes <= 256).all()
    assert times.sum() <= -(-int(demand @ sizes) // 256) * 1.1


def test_personal_data(docs, spark):
    texts = [
        "mail a.b@c.example and x@y.z+d@e.f", "1.2.3.4.5.6.7.8 or 999.1.1.1", "é😀 call (555) 123-4567 or jo (at) ex.ample (dot) com now",
        "4111 1111 1111 1111, 4111 1111 1111 1112", "+1 (22) 333-4444 and +1+2", "7" * 20000, None, "", "version 10.2.123.456 of 2024-05-06",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r["id"]: (r["text"], r["spans"]) for r in personal.with_spans(df).withColumn("spans", personal.listed(F.col("personal"))).collect()}
    cut = lambda k: [(s.split(":")[0], got[k][0][int(s.split(":")[1]) : int(s.split(":")[2])]) for s in got[k][1].split(",") if s]
    assert cut(0) == [("email", "a.b@c.example"), ("email", "x@y.z"), ("email", "+d@e.f")]
    assert cut(1) == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert cut(2) == [("phone", "(555) 123-4567"), ("email", "jo (at) ex.ample (dot) com")]
    assert cut(3) == [("card", "4111 1111 1111 1111")]
    assert [cut(k) for k in (5, 6, 7, 8)] == [[], [], [], []]
    clean = {r["id"]: r["text"] for r in personal.redacted(df).collect()}
    assert clean[2] == "é😀 call [phone] or [email] now" and clean[6] is None and clean[5] == texts[5]


def test_secrets_and_texts_full_of_numbers(spark):
    # Both values are made up for the test.
    digest, key = "04dbebab91ab85687d33eeaaf9ac699e1188f962", "Xy7kkQ92mmLp0a9Zr1"
    numbers = " and ".join(str(5550000000 + i) for i in range(20000))
    texts = [f'token = "{digest}" x', f"commit {digest}", f"my password is {key}.", numbers]
    clean = {r["id"]: r["text"] for r in personal.redacted(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()}
    assert clean == {0: 'token = "[secret]" x', 1: texts[1], 2: "my password is [secret].", 3: numbers}


def test_archived_pages_keep_large_ids(spark, tmp_path):
    ids = [2**60 + 1, 2**60 + 3, 2**60 + 2, -5]
    pages = spark.createDataFrame([(i, "u", "same" if i > 0 else "other") for i in ids], "page_id long, url string, html string")
    got = archives.read_packages(archives.write_packages(pages.repartition(3), str(tmp_path / "packages"))).collect()
    assert {r["key"]: (r["record_type"], r["refers_to"]) for r in got} == {
        2**60 + 1: ("response", None), 2**60 + 2: ("revisit", 2**60 + 1), 2**60 + 3: ("revisit", 2**60 + 1), -5: ("response", None)
    }


def test_packing_takes_long_runs_of_blanks(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b")], "doc_id long, text string")
    assert packing.packed(docs).groupBy("doc_id").agg(F.sum("length")).collect() == [(1, 2_000_002)]


def test_web_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", None, "", "<p>é</p>", "x" * 100_000, "last"]
    pages = spark.createDataFrame([(i, f"http://h.example/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    packages = archives.write_packages(pages.repartition(2), str(tmp_path / "packages"))
    got = by_id(archives.read_packages(packages, span=200), "key")
    first = {}
    for i, h in enumerate(html):
        data = (h or "").encode()
        r, origin = got[i], first.setdefault(data, i)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if origin == i else ("revisit", origin))
        assert r["payload"] is None if origin != i else bytes(r["payload"]) == data
    import zipfile

    path = packages.first()["path"]
    with zipfile.ZipFile(path) as package, open(path, "rb") as file:
        members = archives.stored_members(file, os.path.getsize(path))
        assert {n: size for n, (_, size) in members.items()} == {i.filename: i.file_size for i in package.infolist()}
        assert re.match(rb"WARC/1.1\r\n", zlib.decompressobj(wbits=31).decompress(package.read(archives.ARCHIVE)))


def test_packing_ranks_pieces_without_their_tokens(spark):
    docs = spark.createDataFrame([(k, "word " * n) for k, n in [(1, 5000), (1, 30), (2, 30), (None, 700)]], "doc_id long, text string")
    packed = packing.packed(docs, keep_ids=True)
    rows = packed.collect()
    assert len(rows) == 6 and all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", packed._jdf.queryExecution().sparkPlan().toString())
    assert sorted("ids#" in scan for scan in scans) == [False, False, True]


def test_web_pages_reach_python_in_short_batches(spark, tmp_path):
    page = (1, "https://example.org/", "<html lang=en><p>some words of a page</p></html>")
    spark.createDataFrame([page], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    assert jobs.page_languages(spark, str(tmp_path)).count() == 1
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "1000"
