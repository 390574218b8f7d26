"""Corpus operators on small made-up rows, against the libraries whose results they
must equal, against brute force, and on odd rows: nulls, empty and repeated texts,
empty tables and clashing column names."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlake.llm import (
    components,
    decontamination,
    encoding,
    grading,
    language,
    page_text,
    passages,
    personal_data,
    quality_rules,
    similarity,
    token_counts,
)

SCHEMA = "doc_id long, text string, id string, size int"
WORDS = "river stone light winter paper engine garden music letter window bridge market forest silver candle harbor".split()


def prose(seed: int, count: int = 120) -> str:
    """Made-up prose that no other seed repeats at length."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ed", "ing", ","]) for _ in range(count))


@pytest.fixture(scope="module")
def odd_texts():
    return [
        None, "", " ", "one", "\n\n  two \t words ", "A<|endoftext|>b <|startoftext|>", "İstanbul ΣΑΣ é é 日本語 ½ ²",
        "a\x1cb\x85c　d", "don't stop's 12345 ٣٤ ...!!!", "x" * 3000, "ab" * 900 + " end", prose(1), prose(1),
    ]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    return spark.createDataFrame([(k, t, "clash", 7) for k, t in enumerate(odd_texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs, empty, odd_texts):
    from tokenizers import Tokenizer

    file = vocabulary("byte_bpe_50k.json")
    expected = [len(e.ids) for e in Tokenizer.from_file(file).encode_batch([t or "" for t in odd_texts])]
    rows = token_counts.count_tokens(docs, file).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == expected
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in odd_texts]
    assert token_counts.count_tokens(empty, file).count() == 0


def test_encoding_and_decoding_equal_the_library(docs, odd_texts):
    import numpy as np
    from tokenizers import Tokenizer

    file = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    for row in encoding.encode_and_decode(docs, file).collect():
        ids = library.encode(odd_texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_decontamination_equals_brute_force(spark, docs, empty):
    items = {"a": prose(50, 30), "b": "Short item here", "c": prose(51, 12), "d": None, "e": "...", "f": prose(50, 30)}
    texts = {
        1: prose(1) + " " + prose(50, 30).upper() + " tail",
        2: "say short ITEM here, short item here",
        3: prose(51, 12)[:-6],
        4: None,
        5: prose(2),
        6: " ".join(prose(50, 30).split()[5:14]),
        7: " ".join(prose(50, 30).split()[5:15]),
    }
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    lower = lambda t: find("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))

    def brute(text):
        words, hit, found = lower(text), set(), set()
        for item, content in items.items():
            own = lower(content)
            size = min(10, len(own))
            for k in range(len(own) - size + 1 if own else 0):
                for p in range(len(words) - size + 1):
                    if words[p : p + size] == own[k : k + size]:
                        hit |= set(range(p, p + size))
                        found.add(item)
        return len(words), len(hit), sorted(found)

    rows = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], SCHEMA)
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = decontamination.find_contamination(rows, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {k: brute(t) for k, t in texts.items()}
    assert decontamination.find_contamination(rows, benchmark.limit(0)).filter("n_hit = 0").count() == len(texts)
    assert decontamination.find_contamination(empty, benchmark).count() == 0


def changed(text: str, *places: int) -> str:
    words = text.split()
    for p in places:
        words[p] = f"other{p}"
    return " ".join(words)


def test_similar_documents_equal_brute_force(spark, empty):
    texts = [prose(1), prose(1), changed(prose(1), 5), changed(prose(1), 5, 60), changed(prose(1), 20, 40, 60, 80), prose(2)]
    texts += [None, "", "a b", "A  b", "a b c d e", "a b c d e f g h", "a b c d e f g", "x a b c d e f g h"]
    texts += [changed(prose(3), k, 119 - k) for k in range(25)]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    rows = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)] + [(None, "no id", "x", 1)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.group_similar(rows).collect()}
    assert got == {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}
    assert similarity.group_similar(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(101, 100), (100, 101), (7, 7)], "a long, b long")
    found = {tuple(r) for r in components.components(links).collect()}
    assert found == {(k, 0) for k in range(1, 41)} | {(101, 100)}


def test_repeated_passages_are_found_and_others_left_alone(spark, empty):
    shared = prose(9, 70)
    texts = [prose(1) + " " + shared, shared + " " + prose(2), prose(3) + " " + changed(shared, 30), prose(4), None, "", prose(5, 49), prose(5, 49)]
    rows = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA)
    got = passages.find_repeated_passages(rows).collect()
    assert {r.doc_id for r in got} == {0, 1, 2}
    assert {(r.start_word, r.end_word) for r in got if r.doc_id < 2} == {(120, 190), (0, 70)}
    assert passages.find_repeated_passages(empty).count() == 0


def test_members_of_large_groups_are_not_all_compared_with_each_other(spark, monkeypatch):
    draw = np.random.default_rng(3)
    bodies = [[f"w{n}" for n in draw.integers(0, 10**6, 120)] for _ in range(2)]
    bodies[1][50:75] = bodies[0][50:75]  # both groups share a line that is too short for a passage
    rows = []
    for k in range(80):
        words = list(bodies[k % 2])
        words[draw.integers(5, 40)] = f"own{k}"
        rows.append((k, " ".join(words)))
    found, store = [], passages.stored

    def counted(df, name, *partitions):
        table = store(df, name, *partitions)
        if name == "passages":
            found.append(table.count())
        return table

    monkeypatch.setattr(passages, "stored", counted)
    got = {r.doc_id: r.like_id for r in passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: k % 2 if k > 1 else k + 2 for k in range(80)}
    assert sum(found) < 5 * len(rows)


def test_regions_with_only_a_line_in_common_are_not_all_compared(spark, monkeypatch):
    # made-up texts: one line stands in all, and what follows it stands in one other text, without the line
    line = " ".join(f"line{n}" for n in range(25))
    texts = []
    for k in range(60):
        rest = " ".join(f"rest{k}x{n}" for n in range(30))
        texts += [f"{line} {rest}", f"{rest} {prose(k)}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert passages.find_repeated_passages(rows).count() == 0
    found, store = [], passages.stored

    def pairs(batches):
        for batch in batches:
            none = pa.array(np.zeros(batch.num_rows, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("a"), none, none, batch.column("b")], ["region", "begin", "stop", "other"])

    def counted(df, name, *partitions):
        table = store(df, name, *partitions)
        if name == "passages":
            found.append(table.count())
        return table

    monkeypatch.setattr(passages, "compared", pairs)
    monkeypatch.setattr(passages, "stored", counted)
    passages.find_repeated_passages(rows)
    assert 0 < sum(found) < 5 * len(texts)


def test_more_common_places_never_make_less_of_a_passage():
    hit = np.ones(100, bool)
    hit[40:50] = False
    assert passages.dense_stretches(hit) == [(0, 100)]
    hit[:10] = hit[60:] = False
    assert passages.dense_stretches(hit) == []
    draw = np.random.default_rng(3)
    for _ in range(300):
        hit = np.repeat(draw.random(40) < 0.8, draw.integers(1, 12, 40))
        sums = np.concatenate([[0], np.cumsum(hit)])
        covered, got = np.zeros((2, len(hit)), bool)
        for start in np.flatnonzero(hit):
            for end in np.flatnonzero(hit) + 1:
                if end - start >= passages.LEAST and 7 * (sums[end] - sums[start]) >= 6 * (end - start):
                    covered[start:end] = True
        for start, end in passages.dense_stretches(hit):
            got[start:end] = True
        assert (got == covered).all()


def test_passages_with_inserted_and_deleted_words_are_found(spark):
    def edited(text, step, insert):
        words = text.split()
        for place in reversed(range(step, len(words), step)):
            words[place : place + (not insert)] = [f"new{place}"] * insert
        return " ".join(words)

    # each pair shares one passage: 68 words with one word too many or too few, or longer with several
    texts = []
    for k in range(40):
        shared = " ".join(f"{w}{k}x{n}" for n, w in enumerate(prose(k, 68 if k % 4 < 2 else 170).split()))
        texts += [prose(1000 + k) + " " + shared, edited(shared, 34, k % 2) + " " + prose(2000 + k)]
    rows = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.like_id for r in passages.find_repeated_passages(rows).collect()}
    assert got == {k: k ^ 1 for k in range(len(texts))}


def test_regions_with_a_run_in_common_meet_under_few_keys():
    draw = np.random.default_rng(3)
    for _ in range(200):
        one, other = draw.integers(1, 2**31, (2, 300), dtype=np.int32)
        here, there = draw.integers(0, 300 - passages.RUN, 2)
        other[there : there + passages.RUN] = one[here : here + passages.RUN]
        keys = passages.window_keys(one)
        assert set(keys) & set(passages.window_keys(other))
        assert len(keys) < 100


def test_quality_rules_measure_and_reject_junk(spark, docs, empty):
    junk = "\n".join(f"THE {w.upper()}!! ### {w}%%%" for w in WORDS * 2)
    texts = [prose(k) for k in range(60)] + [junk, "same words again and again now ok " * 20, "too short", None]
    rows = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in quality_rules.judge(rows).collect()}
    assert all(got[k].kept for k in range(60))
    assert not any(got[k].kept for k in range(60, 64))
    assert got[60].n_symbols == junk.count("#") + junk.count("%")
    assert got[61].n_repeat_words == got[61].n_words == 140 and got[63].n_words == 0
    assert quality_rules.judge(empty).count() == 0


def test_quality_rules_keep_clean_texts_in_scripts_without_case(spark):
    # made-up sentences of common words
    words = {
        "Arabic": "البيت الكبير قريب من النهر، وفي الحديقة شجرة قديمة يجلس تحتها الناس كل مساء",
        "Persian": "خانه‌های بزرگ نزدیک رودخانه‌اند و مردم هر روز به باغ می‌روند و کتاب می‌خوانند",
        "Hebrew": "הבית הגדול קרוב לנהר ובגן עומד עץ ישן שאנשים יושבים תחתיו בכל ערב",
        "Hindi": "बड़ा घर नदी के पास है। बगीचे में एक पुराना पेड़ है जिसके नीचे लोग हर शाम बैठते हैं।",
        "Korean": "큰 집은 강 가까이에 있고 정원에는 오래된 나무가 있어 사람들이 저녁마다 그 아래에 앉는다.",
    }
    clean = [" ".join(random.Random(k).choices(text.split(), k=60)) for k, text in enumerate(words.values())]
    junk = [" ".join(f"{w.upper()}#{k}" for w in prose(k, 40).split()) for k in range(60)]
    rows = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate([*clean, *junk, *map(prose, range(800))])], SCHEMA)
    got = {r.doc_id: r for r in quality_rules.judge(rows).collect()}
    assert [name for k, name in enumerate(words) if not (got[k].kept and got[k].odd_words == 1)] == []
    assert not any(got[len(clean) + k].kept for k in range(len(junk)))


def test_language_on_held_out_texts(spark, docs):
    kinds = {"aa": "rolu mika sona peti", "bb": "strong khept whisk glyph", "cc": "ça été où élan"}
    text = lambda lang, seed: " ".join(random.Random(seed).choices(kinds[lang].split(), k=30))
    made = [(k, text(lang, k), lang) for k in range(60) for lang in kinds] + [(99, None, "aa"), (98, "12 34", None)]
    rows = spark.createDataFrame(made, "doc_id long, text string, lang string")
    got = language.identify(rows, F.col("doc_id") < 40).join(rows.select("doc_id", "lang"), "doc_id")
    assert got.filter("doc_id IN (98, 99) AND (lang_pred <> 'und' OR score <> 0)").isEmpty()
    assert language.identify(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(True)).filter("lang_pred <> 'und'").isEmpty()
    held_out = language.identify(rows.filter("lang = 'aa' OR doc_id < 40"), F.col("doc_id") < 40).filter("doc_id BETWEEN 40 AND 59")
    assert held_out.filter("lang_pred <> 'aa'").isEmpty()


def test_grades_on_held_out_texts(spark, empty):
    # made-up grades: junk in capitals, insults, and plain prose
    def text(k):
        return [prose(k).upper() + "!!", prose(k) + " you scum and moron", prose(k)][k % 3]

    rows = spark.createDataFrame([(k, text(k), "x", 1) for k in range(300)] + [(900, None, "x", 1)], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 3 > 0), int(k % 3 == 1)) for k in range(240)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in grading.grade(rows, labels).collect()}
    right = [got[k] == (k % 3 == 2) for k in range(240, 300)]
    assert sum(right) >= 57
    assert grading.grade(empty, labels).count() == 0 and grading.grade(rows, labels.limit(0)).count() == 301


def test_personal_data(spark, empty):
    # all made up
    text = "é write ann.b@mail.example.com or +1 (555) 010-2233, card 4111 1111 1111 1111 from 10.0.0.256 and 10.0.0.7 token = \"9ac8172bd0e14f6a8b3c5d7e9f1a2b3c4d5e6f70\""
    rows = spark.createDataFrame([(1, text, "x", 1), (2, prose(1), "x", 1), (3, None, "x", 1), (4, "", "x", 1)], SCHEMA)
    got = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    found = {(s.kind, text[s.start : s.end]) for s in got[1].spans}
    assert {
        ("email", "ann.b@mail.example.com"), ("phone", "+1 (555) 010-2233"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.7"),
        ("secret", "9ac8172bd0e14f6a8b3c5d7e9f1a2b3c4d5e6f70"),
    } <= found
    assert {s.kind for s in got[1].base} == {"email", "phone", "card", "ip"}
    assert all(not got[k].spans for k in (2, 3, 4))
    assert personal_data.find_personal_data(empty).count() == 0


def spans_in(text):
    base, spans = personal_data.find_spans([text], personal_data.trained())[0]
    return {(kind, text[start:end]) for kind, start, end in spans}


def test_secrets_and_addresses_without_digits():
    # all made up
    assert ("secret", "CorrectHorseBattery") in spans_in("then use password=CorrectHorseBattery to get in")
    assert ("email", "jo at example dot com") in spans_in("please write to jo at example dot com about it")
    assert ("secret", "0F3AB8D1C5E79B2460ACDE13579BDF02468ACE13") in spans_in('so TOKEN = "0F3AB8D1C5E79B2460ACDE13579BDF02468ACE13" stays')
    assert not spans_in("the secret of a good token is a password that nobody at home would dot down")


def test_patterns_equal_plain_searches_and_bear_long_runs():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    pick = random.Random(4)
    for _ in range(3000):
        text = "".join(pick.choice("a1.@-_ 0.2@") for _ in range(40))
        found = personal_data.pattern_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in email.finditer(text)], text
        small = [m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s[1:] for s in found if s[0] == "ip"] == small, text
    long = ["1" * 1_000_000, "1.2.3." + "9" * 10_000, "a" * 1_000_000 + "@", "a@" * 100_000, "0" * 9_000 + "1.2.3.4"]
    assert [s[0] for text in long for s in personal_data.pattern_spans(text)] == ["ip"]


def frames(kind, count=5_000):
    return "".join(f"<{kind}>" for _ in range(count))


def test_page_text_bears_deep_nesting_and_unknown_sections(spark):
    pages = [frames("div") + "deep", frames("font") + "deep", frames("article") + "deep", "<p>a<![foo[x]]>b</p>", "<![if !IE]><p>c</p>"]
    rows = spark.createDataFrame([(k, "http://a.example/", html) for k, html in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(rows).collect()}
    assert [got[k].replace("]", "") for k in range(5)] == ["deep", "deep", "deep", "ab", "c"]
    assert page_text.extract_text(rows.limit(0)).count() == 0


def test_recurring_adverts_go_and_quoted_paragraphs_stay(spark):
    def page(k):
        advert = "<div class='x7'><div>Buy two</div><div>Get one</div></div>" if k % 5 == 0 else ""
        quoted = "<p>As the minister said.</p>" if k % 10 == 1 else ""
        return f"<body>{advert}<div><p>Story {k}</p>{quoted}</div></body>"

    rows = spark.createDataFrame([(k, "http://a.example/", page(k), "x") for k in range(100)], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.extract_text(rows).collect()}
    assert got[20] == "Story 20" and got[21] == "Story 21\n\nAs the minister said."


def test_blank_texts_are_not_kept(spark):
    rows = spark.createDataFrame([(k, t) for k, t in enumerate([None, "", " \n\t", "\u00a0"])], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert grading.grade(rows, labels).filter("kept OR kept IS NULL").count() == 0


def test_words_before_unusual_line_ends_count(spark):
    texts = [f"one two three {end}" for end in ("\x85", "\u2028", "\u2029")]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    assert [r.n_words for r in quality_rules.judge(rows).collect()] == [4, 4, 4]


def test_page_text(spark):
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><a>Menu</a></nav><div class='box'>Join us</div>"
        "<article><h1>Title &amp; {0}</h1><p>First\n  <b>bold</b> text {0}<p>Same line</p><form>Send</form>"
        "<section id='comments'><p>Nice!</p></section></article><footer>f</footer></body></html>"
    )
    plain = "<body><div><a>Home</a> <a>News</a></div><div><p>Story {0}</p></div></body>"
    pages = [(k, "http://a.example/x", page.format(k)) for k in range(6)] + [(k, "http://b.example/", plain.format(k)) for k in range(10, 16)]
    rows = spark.createDataFrame([*pages, (20, None, None), (21, "x", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(rows).collect()}
    assert got[3] == "Title & 3\n\nFirst bold text 3\n\nSame line"
    assert got[12] == "Story 12"
    assert got[20] == got[21] == ""


def test_copies_of_a_page_are_no_template(spark):
    plain = "<html><body><div><a>Home</a></div><div><p>Story {0}</p><ul><li>Item {0}</li></ul></div></body></html>"
    framed = "<body><article><h1>Title {0}</h1><div><p>Story {0}</p></div><ul><li>Item {0}</li></ul></article></body>"
    numbers = [*range(8), *[50] * 8]
    pages = [(k, "http://a.example/", plain.format(n)) for k, n in enumerate(numbers)]
    pages += [(100 + k, "http://b.example/", framed.format(n)) for k, n in enumerate(numbers)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(rows).collect()}
    for k, n in enumerate(numbers):
        assert got[k] == f"Story {n}\n\nItem {n}"
        assert got[100 + k] == f"Title {n}\n\nStory {n}\n\nItem {n}"


@pytest.mark.parametrize(
    "frame",
    [
        "<body class='has-sidebar'>{}</body>",
        "<body class='sidebar'>{}</body>",
        "<div id='page' class='nav-open'>{}</div>",
        "<main class='widget'><div class='sidebar'>{}</div></main>",
        "<div class='widget'>{}</div><div class='related'><article>Another story</article></div>",
    ],
)
@pytest.mark.parametrize("article", ["<article class='post comments-open'>{}</article>", "<article class='sponsored'>{}</article>"])
def test_names_of_what_holds_the_article_do_not_hide_it(frame, article):
    inside = "<h1>A long title</h1><p>And its story</p><div class='share-links'>Send</div><div id='comments'><article class='comment'>Nice</article></div>"
    assert page_text.extract(frame.format(article.format(inside)), set()) == "A long title\n\nAnd its story"
    assert page_text.extract("<body class='sidebar'><div class='nav-open'><p>Text</p></div><div class='site-menu'>Home</div></body>", set()) == "Text"


def test_pipeline_keeps_one_clean_copy(spark, scratch):
    import corpus_pipeline

    folder = f"{scratch}/corpus-{hashlib.sha1(os.urandom(8)).hexdigest()}"
    texts = [prose(1), prose(1), prose(2) + " " + prose(50, 20), prose(3) + " mail ann@mail.example.com", "short", None]
    made = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(50, 20))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {0, 3}


def test_pipeline_stages_decide_on_rows(spark, scratch):
    import corpus_pipeline

    folder = f"{scratch}/corpus-{hashlib.sha1(os.urandom(8)).hexdigest()}"
    spark.createDataFrame([(1, prose(50, 20))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    def after(stage, *rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted((tuple(r) for r in stage(spark, docs, folder).collect()), key=str)

    good, other = prose(1), prose(2)
    assert after(corpus_pipeline.keep_good, (None, good), (1, other), (1, "short")) == [(1, other), (None, good)]
    copies = (7, good), (7, good), (None, good), (None, other), (7, prose(3))
    assert after(corpus_pipeline.keep_one_of_each, *copies) == sorted([(7, good), (7, prose(3)), (None, other)], key=str)
    dirty = other + " " + prose(50, 20)
    assert after(corpus_pipeline.drop_contaminated, (None, dirty), (None, good), (1, dirty), (1, good)) == [(1, good), (None, good)]
    # made-up addresses
    mails = (None, "mail ann@mail.example.com"), (1, "bob@mail.example.com wrote"), (1, "nothing of the kind here")
    masked = [(1, "<email> wrote"), (1, "nothing of the kind here"), (None, "mail <email>")]
    assert after(corpus_pipeline.mask_personal_data, *mails) == masked


def test_rows_are_numbered_by_their_place_in_the_files(spark, scratch):
    import corpus_pipeline

    folder = f"{scratch}/numbered rows"
    spark.range(1000).selectExpr("id AS doc_id", "'a b' AS text").repartition(3).write.parquet(folder)
    rows = corpus_pipeline.numbered(spark.read.parquet(folder))
    first, again = ({r[corpus_pipeline.ROW]: r.doc_id for r in df.collect()} for df in (rows, rows.repartition(5)))
    assert first == again and sorted(first.values()) == list(range(1000))


def test_tables_on_the_way_to_a_result_are_deleted(spark):
    from orderlake.llm.storage import result_only, stored

    on_the_way = []

    def make():
        on_the_way.append(stored(spark.range(5), "step"))
        return on_the_way[0].filter("id > 2")

    assert result_only(make, "result").count() == 2
    path = on_the_way[0].inputFiles()[0].removeprefix("file://")
    assert not os.path.exists(path)
