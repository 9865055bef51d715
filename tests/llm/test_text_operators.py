"""Operators for corpus text against brute-force versions and exact round trips, on made-up rows."""

import hashlib
import itertools
import os
import random
import re
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kassenwerk.llm import (
    bpe,
    exact_dedup,
    fingerprints,
    language,
    line_dedup,
    main_text,
    near_dedup,
    packing,
    token_files,
    web_archive,
)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = "the red fox runs over a green hill while nine old owls watch from dark trees by Lake Orta".split()


def made_text(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", ",", "s"]) + str(draw.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with a null, empty and white-space ones, copies, and columns named like results."""
    texts = [None, "", " \n\t ", "one", "ONE", "Été  à la mer's\n", "<|endoftext|> x", "x" * 5000, "日本語 テキスト　です"]
    texts += [made_text(i, 5 + i) for i in range(20)] + [made_text(19, 24), made_text(19, 24).upper()]
    rows = [(3 * i, t, "en", "s", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, ids string, key int").repartition(3)


@pytest.fixture(scope="module")
def expected(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}


def test_encoding_equals_the_tokenizer_library():
    draw = random.Random(1)
    pieces = ["'s", "'re", " ", "  ", "\n", "\t", "é", "a", "B", "12", "!?", "　", "\x85", " ", "漢字", "😀", "<|endoftext|>"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(30))) for _ in range(3000)] + [None, ""]
    encoder, tokenizer = bpe.load(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    ids, offsets = encoder.encode(pa.array(texts))
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encoder.decode(ids[a:b]) == (text or "")


def test_encode_and_decode(docs, expected):
    rows = bpe.encode_and_decode(docs, TOKENIZER).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: r.ids for r in rows} == expected
    assert {r.doc_id: r.decoded for r in rows} == texts


def test_packing_fills_sequences_and_loses_no_id(docs, expected):
    pieces = packing.pack(docs, TOKENIZER, end_id=0, length=64).collect()
    found = {k: [] for k in expected}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found[p.doc_id]) and p.doc_tokens == len(expected[p.doc_id]) + 1
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert found == {k: v + [0] for k, v in expected.items()}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert sorted(filled) == list(range(len(filled))) and set(list(filled.values())[:-1]) == {64}


def test_token_files_round_trip(docs, expected):
    rows = token_files.read_token_files(token_files.write_token_files(docs, TOKENIZER, end_id=2)).collect()
    rows = {r.doc_id: r for r in rows}
    start = 0
    for key in sorted(expected):
        assert rows[key].start == start
        assert np.frombuffer(rows[key].ids, "<u4").tolist() == expected[key] + [2]
        start += len(expected[key]) + 1


@pytest.mark.parametrize("bits", [1, 5, 8, 11, 16, 17, 31, 32])
def test_bits_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, np.uint64).astype(np.uint32)
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack_bits(packed, bits, 1001) == ids).all()


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda text: F.sha2(text, 256).substr(1, 1)])
def test_equal_texts_are_found_even_if_digests_collide(docs, digest):
    groups = {}
    rows = docs.collect()
    for r in rows:
        groups.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""), []).append(r.doc_id)
    wanted = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {tuple(r)[:4] for r in exact_dedup.mark_copies(docs, digest=digest).collect()} == wanted


def test_winnowing_keeps_window_minima(spark):
    words = made_text(3, 60).split()
    kept, marks = spark.range(1).select(
        fingerprints.hashes(fingerprints.winnow(F.lit(" ".join(words)))).alias("h"),
        fingerprints.positions(fingerprints.winnow(F.lit(" ".join(words)))).alias("p"),
    ).first()
    runs = [words[i : i + 5] for i in range(56)]
    hashed = spark.createDataFrame([(i, *r) for i, r in enumerate(runs)], "i int, a string, b string, c string, d string, e string")
    h = {r.i: r.h & 0xFFFFFFFF for r in hashed.select("i", F.xxhash64("a", "b", "c", "d", "e").alias("h")).collect()}
    wanted = sorted({min(range(s, s + 8), key=lambda i: (h[i], -i)) for s in range(49)})
    assert marks == wanted and kept == [h[i] for i in wanted]


def test_edited_texts_take_from_the_next(docs):
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    got = {r.doc_id: r for r in fingerprints.compare_with_edited(docs).collect()}
    for (key, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        assert got[key].edited == text[: len(text) - half] + following[:half]
        assert 0 <= got[key].near_edited <= 1 and 0 <= got[key].near_next <= 1


def test_similar_documents_against_all_pairs(spark):
    draw, rows = random.Random(4), [(900, None), (901, " "), (902, "a b"), (903, "A  b"), (904, "a b c")]
    for base in range(12):
        words = made_text(base, 60).split()
        for copy in range(8):
            edited = list(words)
            for _ in range(copy % 4):
                edited[draw.randrange(60)] = f"new{draw.randrange(10**6)}"
            rows.append((base * 10 + copy, " ".join(edited)))
    sets, group = {}, {k: k for k, _ in rows}
    for key, text in rows:
        w = (text or "").lower().split()
        sets[key] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = near_dedup.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}


def test_repeated_passages_go_and_first_ones_stay(spark):
    passage = "\n".join([made_text(50, 30), "short", made_text(51, 40)])
    rows = [(1, f"{made_text(1, 9)}\n{passage}"), (2, f"{passage}\n{made_text(2, 40)}\nshort"), (3, passage), (4, None), (5, "short")]
    frame = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, removed_lines int")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(frame).collect()}
    assert [got[i].text for i in range(1, 6)] == [rows[0][1], f"{made_text(2, 40)}\nshort", "", None, "short"]
    assert [got[i].removed_lines for i in range(1, 6)] == [0, 3, 3, 0, 0]


def test_repeated_passages_are_found_within_lines(spark):
    passage = made_text(60, 50)
    first, second = f"{made_text(61, 33)} {passage} {made_text(62, 20)}", f"{made_text(63, 21)}\nStart {passage} end.\n{made_text(64, 35)}"
    rows = [(1, first), (2, second), (3, f"New {passage}"), (4, passage.replace(" ", "\n", 1) + "\n\nlast")]
    got = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in got} == {
        1: (first, 0), 2: (second.replace(f" {passage}", ""), 1), 3: ("New", 1), 4: ("last", 2)
    }


def test_language_of_unseen_texts(spark):
    # Made-up vocabularies of two languages.
    words = {"aa": "lomi tara sulo mineta orali fasu".split(), "bb": "krant stirp dworg plecht skund brolf".split()}
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choices(words[name], k=12)), name) for i in range(80) for name in words]
    known = language.learn(spark.createDataFrame(rows[:100], "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame(rows[100:] + [(1, None, "aa"), (2, "12 !", "bb")], "doc_id long, text string, lang string")
    got = language.identify(unseen, known, key="text").collect()
    wanted = {text: name for _, text, name in rows[100:]} | {None: "und", "12 !": "und"}
    assert all(r.lang_pred == wanted[r.text] and 0 <= r.score <= 1 for r in got)


def test_a_language_with_one_short_text_takes_no_others(spark):
    # Made-up words, most of them seen once.
    draw = random.Random(8)
    syllables = {"aa": "lo mi ta ra su ne fa".split(), "bb": "kra stir dwo ple sku bro".split()}
    rows = [(i, " ".join("".join(draw.choices(s, k=4)) for _ in range(20)), name) for i in range(60) for name, s in syllables.items()]
    labelled = rows[:80] + [(900, "ok", "cc"), (901, "ciao a tutti", "dd")]
    known = language.learn(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    got = language.identify(spark.createDataFrame(rows[80:] + [(901, "ciao a tutti", "dd")], "doc_id long, text string, lang string"), known, key="text")
    assert {r.text: r.lang_pred for r in got.collect()} == {text: name for _, text, name in rows[80:]} | {"ciao a tutti": "dd"}


def test_minimum_cut_is_the_cheapest_labelling():
    draw = random.Random(7)
    for _ in range(300):
        n = draw.randint(2, 7)
        weights = [draw.randint(-12, 12) for _ in range(n)]
        edges = [(i - 1, i, draw.randint(0, 6)) for i in range(1, n)] + [(*draw.sample(range(n), 2), draw.randint(1, 5))]

        def cost(labels):
            against = sum(abs(w) for w, chosen in zip(weights, labels) if (w > 0) != chosen)
            return against + sum(c for a, b, c in edges if labels[a] != labels[b])

        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(main_text.minimum_cut(weights, edges)) == best


def test_article_text_of_a_page():
    # A made-up page with everything that is no article text.
    page = """<html><head><title>x</title></head><body class="has-sidebar"><header><h1>Site</h1><a href=/>Home</a></header>
    <div class="cookie-notice"><p>We use cookies on this site, accept them all now please.</p></div><div id="main-content">
    <h1>Title &amp; more</h1><p>First&nbsp;para   with <b>bold</b> text &lt;x&gt;.<p>Ok.<div class=ad>Buy</div><form><label>Mail</label></form>
    <ul><li>one<li>two</ul><aside>x y z</aside></div><section class="comments"><article><p>Nice article, thanks a lot for it</p>
    </article></section><script>if(a<b){x("</p>")}</script><footer>c</footer></body>"""
    assert main_text.main_text(page) == "Title & more\nFirst para with bold text <x>.\nOk.\none\ntwo"
    assert main_text.main_text("") == "" and main_text.main_text("<p>a<") == "a<"


@pytest.mark.parametrize("attributes", ["hidden", 'class="x" hidden', "HIDDEN id=a", "hidden=until-found class='x'", 'aria-hidden="true"'])
def test_hidden_blocks_are_left_out(attributes):
    shown = 'class="hidden-gem" data-hidden="no" title="a hidden place" lang=hidden'
    page = f"<article><p>One two three four.</p><p {attributes}>Five six seven.</p><p {shown}>Eight nine ten eleven.</p></article>"
    assert main_text.main_text(page) == "One two three four.\nEight nine ten eleven."


@pytest.mark.parametrize("wrapper", ["right-sidebar", "ad-free", "comments-open", "header-fixed"])
@pytest.mark.parametrize("inner", ["article", "main"])
def test_names_of_layout_wrappers_do_not_hide_the_article(wrapper, inner):
    # A made-up page whose article stands in a wrapper that is named like a side column or the like.
    article = f"<{inner}><h1>Title</h1><p>The first paragraph has a few words.</p><div class=ad>Buy</div></{inner}>"
    others = "<div class=sidebar><p>Other texts of this site</p></div><div class=comments><article><p>Nice, thanks a lot</p></article></div>"
    wanted = "Title\nThe first paragraph has a few words."
    assert main_text.main_text(f"<body><div class={wrapper}>{article}{others}</div></body>") == wanted
    assert main_text.main_text(f"<body><div class={wrapper}>{article}</div>{others}</body>") == wanted


def test_web_archive_round_trip(spark):
    page = "<p>" + "ü" * 100
    rows = [(1, "http://a/x y", page), (2, "http://b/", page), (3, None, "<p>"), (4, "http://d/", "<p>"), (5, "http://e/", None)]
    packages = web_archive.write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"), "2025-01-01T00:00:00Z")
    got = {r.page_id: r for r in web_archive.read_packages(packages).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None), 5: ("response", None)
    }
    for key, _, html in rows:
        body = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert key == 2 or got[key].payload == body
    for package in packages.collect():
        assert zipfile.ZipFile(package.path).testzip() is None
    assert [r.page_id for r in web_archive.read_packages(packages, ["http://d/"]).collect()] == [4]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        bpe.encode_and_decode(docs, TOKENIZER),
        language.identify(docs, language.learn(docs)),
        line_dedup.remove_repeated_passages(docs),
        fingerprints.compare_with_edited(docs),
        near_dedup.similar_documents(docs),
        main_text.extract_main_text(pages),
        token_files.read_token_files(token_files.write_token_files(docs, TOKENIZER, end_id=2)),
        exact_dedup.mark_copies(docs),
        web_archive.read_packages(web_archive.write_packages(pages, "2025-01-01T00:00:00Z")),
        packing.pack(docs, TOKENIZER, end_id=0),
    ]
    assert [r.count() for r in results] == [0] * 10
