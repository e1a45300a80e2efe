"""Single texts, pages and packings, without Spark.  All texts and credentials here are made up for the tests."""

import random
import re
import string
import time
import uuid

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shopledger.llm import html_text, minhash, secrets, sharding, words
from shopledger.llm.neighbours import hilbert_keys


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="aAbB1é .,\n\t-", max_size=40), max_size=8), st.integers(1, 60))
def test_words_and_shingles_match_regular_expressions(texts, chunk):
    column = pa.array([*texts, None], pa.string())
    for pattern, inside in ((r"[^\x20\x09-\x0D]+", words.SPACED), (r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", words.LETTERS_AND_DIGITS)):
        found, runs = [], []
        for part in words.split_words(column, inside, chunk):
            found += [part.hash[a:b].tolist() for a, b in zip(part.first[:-1], part.first[1:])]
            values, first = words.distinct_per_text(*words.shingles(part, 3))
            runs += np.diff(first).tolist()
        expected = [re.findall(pattern, small(t or "")) for t in column.to_pylist()]
        assert [len(f) for f in found] == [len(e) for e in expected]
        names = {}
        for f, e in zip(found, expected):
            assert all(names.setdefault(w, h) == h for w, h in zip(e, f))
        assert len(set(names.values())) == len(names)
        assert runs == [len({tuple(e[i:i + 3]) for i in range(max(1, len(e) - 2))}) if e else 0 for e in expected]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    common, own = rng.integers(0, 2**63, 800, dtype=np.uint64), rng.integers(0, 2**63, (2, 100), dtype=np.uint64)
    values = np.concatenate([np.sort(np.concatenate([common, o])) for o in own])
    a, b = minhash.signatures(values, np.array([0, 900, 1800]), 500)
    assert abs((a == b).mean() - 0.8) < 0.07
    fewest = minhash.least_matches(500, 0.8, 1e-6)
    assert len(minhash.may_be_similar(a[None], b[None], fewest, np.array([0]), np.array([0]))) == 1
    assert len(minhash.may_be_similar(a[None], b[None, ::-1], fewest, np.array([0]), np.array([0]))) == 0


def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def spans(text):
    known = secrets.known_secrets(text)
    return [text[a:b] for a, b, _ in known], [text[a:b] for a, b, _ in secrets.random_strings(text, known)]


def test_secrets_in_known_formats():
    key, digits = "AKIA" + "Q7" * 8, "0123456789abcdef"
    assert spans(f"x {key} PassWord = 'abcdefghijkl' token=short {digits}") == (
        [key, "PassWord = 'abcdefghijkl", digits], [])
    # a failing match uses up its text: the second name is the value of the first
    assert spans('token: password= "abcdefghijklmnop"')[0] == []


def test_random_strings_are_found_unless_allowed():
    random = "q7RfZ2kLx9TbW4mNc8VdY3hJ"
    assert spans(f"see {random} here") == ([], [random])
    assert spans("see Donaudampfschifffahrtsgesellschaft1 and aaaaaaaaaaaaaaaaaaaaaaa1")[1] == []
    assert spans(str(uuid.UUID(int=2**127 + 987654321987654321)).upper())[1] == []


def test_random_strings_of_every_character_class_are_found():
    rng = random.Random(3)
    for characters in (string.ascii_uppercase + "234567", string.ascii_lowercase + string.digits, string.ascii_letters):
        made_up = ["".join(rng.choice(characters) for _ in range(40)) for _ in range(500)]
        assert sum(bool(spans(f"see {s} here")[1]) for s in made_up) >= 450  # letters alone: 94 % at this threshold
    for plain in ("internationalizationframework2", "GetUserAccountDetailsFromDatabase", "DONAUDAMPFSCHIFFFAHRT1800"):
        assert spans(plain)[1] == []


def test_random_strings_never_overlap_known_ones():
    random = "q7RfZ2kLx9TbW4mNc8VdY3hJ"  # made up
    assert spans(f"token={random} {random} x") == ([f"token={random}"], [random])


def test_long_strings_and_unclosed_tags_take_linear_time():
    size = 1 << 20
    strings = ["0123456789ABCDEF", "0123456789", "abcdefghij", "0123456789abcdef"]
    pages = ["<a ", "<div>x", "<script ", '<a href="x>', "<b>x</i>", "<li><p>x"]
    begin = time.process_time()
    for unit in strings:
        spans(unit * (size // len(unit)))
    for unit in pages:
        html_text.main_text(unit * (size // len(unit)))
    assert time.process_time() - begin < 120  # hours if it grew with the square


@given(st.text(alphabet="ab1Zx", min_size=20, max_size=60), st.floats(0.5, 2.3))
def test_random_runs_match_windows_counted_anew(text, bits):
    def entropy(part):
        share = np.array([part.count(c) for c in set(part)]) / len(part)
        return -(share * np.log2(share)).sum()

    hit = {i + k for i in range(len(text) - 19) if entropy(text[i:i + 20]) >= bits for k in range(20)}
    near = any(abs(entropy(text[i:i + 20]) - bits) < 1e-9 for i in range(len(text) - 19))
    found = {i for a, b in secrets.random_runs(text, 0, len(text), bits) for i in range(a, b)}
    assert near or found == hit


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head>
<body class="with-sidebar"><header>Site</header><nav><ul><li>Home<li>News</ul></nav><div class="ad">Buy now.</div>
<article><h1>A  title</h1><p>First &amp; <b>bold</b>
line, of text.<p>Second one; it goes on &lt;here&gt;.<!-- </article> --><aside>Related</aside><p>End</article>
<div id="comments"><p>A reader writes a long comment, full of points. And more, and more.</p></div>
<form>Search<input></form><footer>(c)</footer></body>"""


def test_main_text_keeps_the_article_only():
    assert html_text.main_text(PAGE) == "A title\nFirst & bold line, of text.\nSecond one; it goes on <here>.\nEnd"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") [:0] == ""
    assert html_text.main_text("<body><nav>Menu</nav><p>Plain words, here.</p></body>") == "Plain words, here."


def test_main_text_keeps_titles_and_short_sections():
    long = "<p>" + "A long sentence, with several parts; and an end. " * 5 + "</p>"
    inner = f"<h1>Title</h1><div>{long}{long}</div><section><h2>Parts</h2><ul><li>Flour<li>Eggs</ul></section>"
    text = "A long sentence, with several parts; and an end. " * 5
    expected = "\n".join(["Title", text.strip(), text.strip(), "Parts", "Flour", "Eggs"])
    menu = "<div><ul><li>Home<li>News</ul></div>"
    for tag in ("article", "main", "div"):
        assert html_text.main_text(f"<body>{menu}<{tag}>{inner}</{tag}></body>") == expected


@given(st.lists(st.integers(1, 50), min_size=1, max_size=40))
def test_best_fit_takes_the_tightest_bin(sizes):
    sizes, free, expected = sorted(sizes, reverse=True), [], []
    for size in sizes:
        fits = [(f, b) for b, f in enumerate(free) if f >= size]
        bin_ = min(fits)[1] if fits else len(free)
        free += [] if fits else [50]
        free[bin_] -= size
        expected.append(bin_)
    assert sharding.best_fit(sizes, 50) == expected


def test_pack_gives_an_oversized_group_its_own_shard():
    bins = sharding.pack([1000, *[10] * 30], 4)
    assert [bins.count(b) for b in range(4)] == [1, 10, 10, 10]
    assert sharding.pack([], 4) == []
