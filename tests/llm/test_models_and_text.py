"""Operators on single texts: against plain Python, exact round trips and held-out labels."""

import os
import time
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from contrail.llm import byte_bpe, credential_model, language, main_text, quality_model, quality_rules, secret_scan
from contrail.llm.words import WORD_RE

TEXT = "doc_id long, text string, score string"
LONG = "the of and to a in that it is was " * 400
#: Null, empty, blank, short, repeated, very long and non-Latin texts.
ODD = [None, "", " \n\t", "One.", "a b c a b c a b c", LONG, "日本語  x", "same line\nsame line\n\nother", "same line\nsame line\n\nother"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i if i else None, t, "mine") for i, t in enumerate(ODD)], TEXT)


def counts(text):
    words = WORD_RE.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else set(range(len(words)))
    lines = [line for line in (text or "").split("\n") if WORD_RE.search(line)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in quality_rules.SYMBOLS), len(lines) - len(set(lines)), len(covered)


def test_rule_counts(odd, spark):
    rows = quality_rules.judge(odd).collect()
    assert sorted(tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in rows) == sorted(map(counts, ODD))
    assert {r.score for r in rows} == {"mine"} and all(r.base_failed and not r.kept for r in rows)
    assert quality_rules.judge(odd.limit(0)).count() == 0


def test_long_text_without_repeated_windows(spark):
    # The hashes of the two windows around "b c" agree in their low 46 bits.
    words = ["x5681", "b", "c", *[f"f{i}" for i in range(140_000)], "x859290", "b", "c"]
    row = quality_rules.judge(spark.createDataFrame([(" ".join(words),)], "text string")).first()
    assert (row.n_words, row.n_repeat_words) == (140_006, 0)


def prose(rng, syllables, n):
    """Made-up prose: words of one to three of the syllables."""
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(n)).capitalize() + "."


def test_quality_model_on_unseen_texts(spark, odd):
    rng = np.random.default_rng(1)
    texts = [prose(rng, ["the", "an", "er", "in", "on"], int(rng.integers(20, 90))) for _ in range(400)]
    rows = [(i, t if i % 3 else t.replace(" ", "## "), None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality_model.fit_quality_model(docs, labels)
    found = quality_model.score_quality(docs.where("doc_id >= 300"), model).collect()
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in found]) > 0.95
    again = quality_model.score_quality(odd.selectExpr("*", "cast(null as long) n_chars"), model).collect()
    assert len(again) == len(ODD) and all(0 <= r.score <= 1 for r in again)
    empty = quality_model.fit_quality_model(docs, labels.limit(0))
    assert empty.score("text", 4) == pytest.approx(0.5, abs=0.05)


def test_pairwise_terms_equal_the_double_sum():
    rng = np.random.default_rng(2)
    x, v, w = rng.normal(size=6), rng.normal(size=(6, 3)), rng.normal(size=6)
    pairs = sum(v[i] @ v[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert quality_model.FactorisationMachine(w, v).raw(x, v, w) == pytest.approx(w @ x + pairs)


def test_language_of_unseen_texts(spark, odd):
    rng = np.random.default_rng(3)
    sounds = {"en": ["the", "ing", "tion", "wh"], "de": ["sch", "ung", "ein", "der"], "fr": ["eau", "que", "les", "oi"], "es": ["ción", "ar", "los", "que"]}
    rows = [(i, prose(rng, sounds[k], 30), k) for i, k in enumerate(rng.choice(list(sounds), 400).tolist())]
    docs = spark.createDataFrame(rows + [(None, "x", "en"), (900, "x", None), (901, None, "de")], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 300 or doc_id is null or doc_id >= 900"))
    assert model.languages == {"Germanic": ["de", "en"], "Romance": ["es", "fr"]}
    found = language.predict_language(docs.where("doc_id between 300 and 399"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    und = [r for r in language.predict_language(odd, model).collect() if r.lang_pred == "und"]
    assert len(und) == 3 and all(r.score == 0 for r in und)
    assert language.fit_language_model(docs.limit(0)).predict("text") == ("und", 0.0)


def test_secrets_and_masks(spark, odd):
    # Made-up credentials.
    key, hexa = "AKIA" + "QWERTY12" * 2, "0123456789abcdef" * 2
    text = f"é password = 'abc123' x {key} token: ab PASSWD={hexa}"
    spans = secret_scan.find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [("assign", "password = 'abc123"), ("access", key), ("assign", f"PASSWD={hexa}"), ("hex", hexa)]
    assert secret_scan.mask_secrets(text) == "é [secret]' x [secret] token: ab [secret]"
    found = secret_scan.scan_secrets(odd, None).collect()
    assert len(found) == len(ODD) and not any(r.secrets for r in found)
    assert [r.text for r in secret_scan.redact(odd, None).collect()] == ODD


def test_formats_are_learned():
    # Made-up tokens: a fixed head, then letters and digits.
    rng = np.random.default_rng(4)
    token = lambda: "tk_" + "".join(rng.choice(list("ghjkmnpq23456789"), 24))
    model = credential_model.CredentialModel([token() for _ in range(400)])
    assert np.mean([model.accepts(token()) for _ in range(200)]) > 0.9
    assert not any(map(model.accepts, ["an-ordinary-long-word", "2015-04-12T10:00:00", "thirtythreewords33", "", "TK_GHJK2345GHJK2345GHJK"]))
    assert not credential_model.CredentialModel([]).accepts("tk_a1b2c3d4")


def test_short_credentials_and_whole_ones_around_a_hexadecimal_part():
    # Made-up credentials: short ones, and long ones that are hexadecimal after their head.
    rng = np.random.default_rng(5)
    made = lambda head, letters, n: head + "".join(rng.choice(list(letters), n - 2)) + "a7"
    short = credential_model.CredentialModel([made("k_", "ghjk2345", 10) for _ in range(400)])
    long = credential_model.CredentialModel([made("tk_", "0123456789abcdef", 32) for _ in range(400)])
    hidden = [made("k_", "ghjk2345", 10) for _ in range(100)]
    assert np.mean([secret_scan.mask_secrets(f"see {x} now", short) == "see [secret] now" for x in hidden]) > 0.9
    hidden = [made("tk_", "0123456789abcdef", 32) for _ in range(100)]
    assert np.mean([secret_scan.mask_secrets(f"see {x} now", long) == "see [secret] now" for x in hidden]) > 0.9
    assert secret_scan.mask_secrets("see tk_3f2a now", long) == "see tk_3f2a now"


def test_token_ids_and_round_trip(spark, odd):
    folder = Path(os.environ["TOKENIZER_DIR"])
    import base64

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, (folder / "byte_bpe_50k.tiktoken").open("rb"))}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    definition = byte_bpe.read_vocabulary(folder / "byte_bpe_50k.json")
    rows = byte_bpe.decode(byte_bpe.encode(odd.withColumn("raw", odd.text), definition), definition).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert r.token_ids == plain.encode_ordinary(r.raw or "") and bytes(r.decoded) == (r.raw or "").encode()
        assert all(0 <= s < len(r.raw) for s in r.token_starts) and r.token_starts == sorted(r.token_starts)
    packed = byte_bpe.decode(byte_bpe.encode(odd.withColumn("raw", odd.text), definition, offsets=False, packed=True), definition).collect()
    assert len(packed) == len(ODD)
    for r in packed:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == plain.encode_ordinary(r.raw or "") and bytes(r.decoded) == (r.raw or "").encode()


def test_long_texts_are_cut_without_a_trace(monkeypatch):
    definition = byte_bpe.read_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    codec, text = byte_bpe.Encoder(definition), "it's 12  é😀 <|endoftext|>\n\n x," * 30
    whole = codec.encode(text)
    monkeypatch.setattr(byte_bpe, "PIECE_CHARS", 7)
    assert all(np.array_equal(a, b) for a, b in zip(whole, codec.encode(text)))


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><header>Site</header><div class="top-menu"><a href=1>Home</a></div>
<div id="cookieNotice">We use cookies, ok?</div>%s<aside>Side, text</aside><section id=comments><p>Nice, post!</p></section><form>Mail</form><footer>f</footer></body>"""


@pytest.mark.parametrize("article, text", [
    ("<article><h1>T &amp; t</h1><p>One <b>bo</b>ld,\n two.<p>Second<br>line.</article>", "T & t One bold, two. Second line."),
    ("<div><h2>T</h2><p>One, two, three words of text.<ul><li>a<li>b</ul></div>", "T One, two, three words of text. a b"),
    ("<article><p>Cut off &amp", "Cut off &"),
    ("", ""),
])
def test_main_text(article, text):
    assert main_text.main_text(PAGE % article if text != "Cut off &" else article) == text


def test_text_beside_the_main_container():
    body = "".join(f"<p>Paragraph {i}, with some words, and more of them.</p>" for i in range(10))
    page = f"""<body><div><h1>Title</h1><p>A lead</p><div><div>{body}</div></div><p>Closing text</p><section><h2>Last</h2><p>A short end.</p></section>Loose words.
    <h3>More</h3><ul><li><a href=1>One link.</a><li><a href=2>Another link.</a></ul></div></body>"""
    text = main_text.main_text(page)
    assert text.startswith("Title A lead Paragraph 0,") and text.endswith("more of them. Closing text Last A short end. Loose words.")


def test_teasers_and_comments_do_not_replace_the_text():
    body = "".join(f"<p>Paragraph {i}, with some words, and more of them.</p>" for i in range(10))
    text = " ".join(f"Paragraph {i}, with some words, and more of them." for i in range(10))
    teasers = "<div>" + "<article class=teaser><a href=1>Read this</a> A teaser of some length.</article>" * 3 + "</div>"
    comments = "<div>" + f'<article class="comment">{body}{body}</article>' * 2 + "</div>"
    assert main_text.main_text(f"<body><div>{body}</div>{teasers}{comments}</body>") == text
    assert main_text.main_text(f'<body><article class="post has-sidebar"><div>{body}</div></article>{teasers}</body>') == text


def test_odd_pages(spark, odd):
    rows = main_text.extract_main_text(odd.withColumnRenamed("text", "html").withColumn("text", odd.score)).collect()
    assert sorted(r.text for r in rows) == sorted(" ".join((t or "").split()) for t in ODD)


# Page layouts made up for the test.
STORY = "".join(f"<p>Paragraph {i} of the story, with commas, and enough words to count as text.</p>" for i in range(5))
MENU = '<div class="menu"><a href="/">Home</a> <a href="/b">News</a></div>'


@pytest.mark.parametrize("before, after", [
    ('<div class="content with-sidebar">', "</div>"), ('<div class="no-ads">', "</div>"), ('<div class="navbar-fixed-top">', "</div>"),
    ('<div class="search-results"><div id="page-with-menu">', "</div></div>"), ("<form action='/'>", "</form>"),
])
@pytest.mark.parametrize("article", ["<article>%s</article>", "%s", "<div>%s</div>"])
def test_wrappers_do_not_hide_the_article(before, after, article):
    comments = '<div class="comments"><p>First! I like it. Really. Very much.</p></div>'
    page = f"<html><body>{before}{MENU}{article % STORY}{comments}{after}<footer>Imprint</footer></body></html>"
    assert main_text.main_text(page) == main_text.main_text(f"<body>{STORY}</body>") != ""


def test_menus_and_notices_alone_are_no_article():
    notice = '<div class="cookie-notice"><p>We use cookies. Accept them.</p></div>'
    assert main_text.main_text(f"<body>{MENU}{notice}</body>") == ""
    long = "".join(f"<p>Reader {i} says that this is so. Or is it?</p>" for i in range(40))
    assert "Reader" not in main_text.main_text(f'<body><article>{STORY}{STORY}{STORY}</article><div class="comments">{long}</div></body>')


def test_headline_and_lead_before_the_article():
    page = f"<body><div>{MENU}<h1>Headline</h1><p>The lead tells it all.</p><article>{STORY}</article><p>More news.</p></div></body>"
    assert main_text.main_text(page).startswith("Headline The lead tells it all. Paragraph 0") and "More news" not in main_text.main_text(page)


def test_learned_secrets_after_signs_and_in_addresses():
    # Credentials made up for the test.
    rng = np.random.default_rng(5)
    token = lambda: "tk_" + "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz0123456789"), 29))
    model = credential_model.CredentialModel([token() for _ in range(300)])
    tokens = [token() for _ in range(200)]
    for around in ("auth={}", "see ?sig={}&x=1", "https://host/v1/{}", "'{}'", "a {} b"):
        hits = sum(around.format(t)[s[1] : s[2]] == t for t in tokens for s in secret_scan.find_secrets(around.format(t), model))
        assert hits > 180, around
    assert secret_scan.find_secrets("path/to/some/page=here and/or other=words", model) == []


def test_many_secrets_in_one_text_take_linear_time():
    # Credentials made up for the test.
    model = credential_model.CredentialModel([f"key{i:06d}abc{i * 7919 % 10**6:06d}" for i in range(200)])
    text = " ".join(f"password=hunter{i:06d} key{i:06d}abc{i * 31 % 10**6:06d}" for i in range(20_000))
    start = time.perf_counter()
    assert len(secret_scan.find_secrets(text, model)) == 40_000
    assert time.perf_counter() - start < 10


def test_numbers_are_no_letters(spark):
    docs = spark.createDataFrame([(i, " ".join(["the house is on the hill", "das Haus steht auf dem Berg"][i % 2].split() * 9), ["en", "de"][i % 2]) for i in range(60)], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    odd = spark.createDataFrame([(1, "½ ② Ⅷ 12"), (2, "the house is on the hill")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.predict_language(odd, model).collect()} == {1: "und", 2: "en"}


def test_columns_of_any_name_are_kept_and_empty_tables_stay_empty(spark):
    definition = byte_bpe.read_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    names = ["_words", "_lines", "_windows", "_starts", "_n", "_m", "_base", "_failed", "row", "found", "_score", "_found", "_secrets", "_text"]
    docs = spark.createDataFrame([(1, "One text.", 9), (2, None, None)], "doc_id long, text string, n_chars long")
    docs = docs.select("*", *[F.lit(f"my {c}").alias(c) for c in names])
    steps = [
        quality_rules.judge,
        lambda d: quality_model.score_quality(d, quality_model.fit(np.zeros((0, quality_model.N_FEATURES)), np.zeros(0))),
        lambda d: language.predict_language(d, language.LanguageModel()),
        lambda d: secret_scan.scan_secrets(d, None),
        lambda d: secret_scan.redact(d, None),
        lambda d: main_text.extract_main_text(d.withColumnRenamed("text", "html")),
        lambda d: byte_bpe.decode(byte_bpe.encode(d, definition), definition),
    ]
    for step in steps:
        rows = step(docs).collect()
        assert len(rows) == 2 and all(r[c] == f"my {c}" for r in rows for c in names)
        assert step(docs.limit(0)).count() == 0


def test_text_in_other_scripts_and_languages_is_kept(spark):
    clean = {
        "ru": "Старый дом стоял на краю деревни и каждый вечер хозяин зажигал в окне лампу чтобы путники видели дорогу",
        "ja": "古い 家 は 村 の はずれ に 立って いて 毎晩 主人 が 窓 に 灯り を ともした",
        "it": "La vecchia casa era alla fine del paese e ogni sera il padrone accendeva una lampada per chi passava di là",
        "pl": "Stary dom stał na skraju wsi i nie było w nim nikogo oprócz gospodarza który od lat czekał na syna",
    }
    # Different endings keep windows from repeating.
    rows = [(k, " ".join(f"{w}{c}" if i % 3 == 2 else w for c in "абвгдежз" for i, w in enumerate(t.split()))) for k, t in clean.items() if k in ("ru", "ja")]
    rows += [(k, " ".join(f"{w}{c}" if i % 3 == 2 else w for c in "abcdefgh" for i, w in enumerate(t.split()))) for k, t in clean.items() if k in ("it", "pl")]
    rows.append(("noise", " ".join(f"qxz{i:03d}vbn" for i in range(80))))
    found = {r.lang: r.kept for r in quality_rules.judge(spark.createDataFrame(rows, "lang string, text string")).collect()}
    assert found == {"ru": True, "ja": True, "it": True, "pl": True, "noise": False}


def test_token_starts_are_the_characters_of_their_first_bytes():
    definition = byte_bpe.read_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    encoder, decoder = byte_bpe.Encoder(definition), byte_bpe.Decoder(definition)
    text = "it's 12  é😀 \U00013000𝔘 naïve 日本語\n\n x, " * 5
    ids, starts = encoder.encode(text)
    done = [sum(len(decoder.bytes_of[i]) for i in ids[:k]) for k in range(len(ids))]
    character_of = [i for i, c in enumerate(text) for _ in c.encode()]
    assert starts.tolist() == [character_of[n] for n in done]


def test_one_process_encodes_and_decodes(spark, odd):
    definition = byte_bpe.read_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    together, apart = byte_bpe.encode(odd, definition, decoded=True), byte_bpe.decode(byte_bpe.encode(odd, definition), definition)
    assert together.schema == apart.schema and sorted(map(str, together.collect())) == sorted(map(str, apart.collect()))
    assert together._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
