"""Operators on texts against brute force, with small rows made up for the tests."""

import random
import time

import pytest
from pyspark.sql import functions as F

from setlist.llm import chat, decontamination, html_text, language, mixing, near_duplicates, quality, token_counts

ODD = [(None, "no id"), (90, None), (91, ""), (92, " \n\t"), (93, "one"), (93, "one")]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, label string, n_shingles int")


def _words(rng, n):
    return [f"w{rng.randrange(10_000)}" for _ in range(n)]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    rows = list(ODD)
    for group in range(8):
        base = _words(rng, 120)
        for copy in range(7):
            text = list(base)
            for _ in range(copy):
                text[rng.randrange(120)] = "changed" + str(rng.random())
            rows.append((group * 10 + copy, " ".join(text).upper() if copy == 1 else " ".join(text)))
    got = near_duplicates.near_duplicate_groups(_docs(spark, rows), words=4).collect()
    sets = {i: {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set() for i, t in rows if i is not None}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == label
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got if r.doc_id is not None)
    kept = near_duplicates.drop_near_duplicates(_docs(spark, ODD)).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["90", "91", "92", "93", "None"]


def test_leaks_with_other_values_are_found_and_inconsistent_ones_are_not(spark):
    item = "Yesterday Anna bought 12 apples for 3 euros and later Anna sold all 12 apples again at the old market hall"
    changed = item.replace("Anna", "Boris").replace("12", "40")
    mixed = item.replace("Anna", "Boris", 1).replace("12 apples for", "40 apples for")
    rows = [*ODD, (1, f"before it. {item} after"), (2, f"so it goes. {changed}."), (3, "nothing of the kind is written in here at all"), (4, mixed)]
    bench = spark.createDataFrame([(7, item), (8, None), (None, item), (9, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.benchmark_leaks(_docs(spark, rows), bench).collect()}
    assert got[1, 7] is True and got[2, 7] is False and not {k for k in got if k[0] not in (1, 2, 4)}
    left = decontamination.drop_leaks(_docs(spark, rows), bench)
    assert left.columns == ["doc_id", "text", "label", "n_shingles"] and not {1, 2} & {r.doc_id for r in left.collect()}


def _leaks(item, text):
    return decontamination.Benchmark([(7, item)]).leaks(text)


def test_leaks_with_other_names_at_sentence_starts_and_joined_units_are_found():
    """Made-up questions with exchanged values."""
    item = "Anna bought 12 apples for 3 euros. Anna sold 5 of them to Tom. How many apples does Anna have now?"
    assert _leaks(item, item) == [(7, 1.0, True)]
    assert _leaks(item, f"Here it is. {item.replace('Anna', 'Boris')} Well.") == [(7, 1.0, False)]
    assert _leaks(item, f"so it is that {item.replace('Anna', 'Boris').replace('12', '40')}") == [(7, 1.0, False)]
    assert not _leaks(item, "Boris bought 12 apples for 3 euros. Carl sold 5 of those. Where did Emil go with Paul after that?")
    alike = "Anna has 5 red apples and 3 pears in a bag. Tom has 7 red apples and 2 pears in a bag. Who has more?"
    changed = alike.replace("Anna", "Boris").replace("Tom", "Carl").replace("5", "6").replace("7", "9")
    assert _leaks(alike, changed) == [(7, 1.0, False)]
    weights = "A sack of 12kg and a box of 7kg stand beside a crate of 30kg on the scales."
    assert _leaks(weights, weights.replace("12kg", "15g").replace("7kg", "9 g").replace("30kg", "(41g)")) == [(7, 1.0, False)]
    assert not _leaks("Where is Anna? Tell Tom.", "What is New York? Some say so.")


def test_a_long_passage_of_an_item_is_a_leak():
    words = [f"word{k}" for k in range(59)]
    item = " ".join(words)
    assert _leaks(item, f"before {' '.join(words[10:42])} after") == [(7, 25 / 52, True)]
    assert _leaks(item, f"before {' '.join(words[10:23])} after") == [(7, 6 / 52, True)]
    assert not _leaks(item, f"before {' '.join(words[10:22])} after {' '.join(words[30:42])} it")


def test_short_items_need_a_whole_match():
    """Made-up questions, and clean sentences that share common words with them."""
    capital, days = "What is the capital of France?", "How many days are in a week?"
    assert not _leaks(capital, "He asked what is the capital of trade in the region.")
    assert not _leaks(days, "Nobody could say how many days are in a row on his list.")
    assert _leaks(capital, f"They asked: {capital} Nobody knew.") == _leaks(days, days) == [(7, 1.0, True)]
    assert _leaks(capital, "So what is the capital of Spain, they asked.") == [(7, 1.0, False)]
    sum_of = "Add 5 apples and 7 pears to 5 plums."
    assert _leaks(sum_of, sum_of.replace("5", "6")) == [(7, 1.0, False)] and not _leaks(sum_of, sum_of.replace("5", "6", 1))
    for item in ("Who wrote Hamlet?", "Name four primes."):
        assert _leaks(item, f"It goes on. {item} It ends.") == _leaks(item, item) == [(7, 1.0, True)]
    assert not _leaks("Who wrote Hamlet?", "The man who wrote Hamlet? never came") and not _leaks("Who wrote Hamlet?", "Who wrote Faust?")
    assert _leaks("Yes.", "yes") and not _leaks("Yes.", "So it was. Yes. It was.")


def test_language_and_quality_learn_and_take_odd_rows(spark):
    rng = random.Random(1)
    kinds = {"xx": "abcde", "yy": "vwxyz"}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=5)) for _ in range(20)), k) for i in range(60) for k in [("xx", "yy")[i % 2]]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(labelled)
    assert all(r.lang_pred == ("xx", "yy")[r.doc_id % 2] for r in language.predict_languages(labelled, model).collect())
    odd = {r.doc_id: r.lang_pred for r in language.predict_languages(_docs(spark, ODD), model).collect()}
    assert odd[90] == odd[91] == odd[92] == "und"
    assert language.fit_language_model(labelled.limit(0)).languages == []
    texts = [(i, "A plain sentence, with words." if i % 2 else "BUY!!! $$$ *** NOW ### 123") for i in range(100)]
    marks = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    scores = quality.quality_scores(_docs(spark, texts + ODD), marks).collect()
    assert len(scores) == 106 and all(0 <= r.score <= 1 for r in scores)
    assert all(r.predicted == r.doc_id % 2 for r in scores if r.doc_id is not None and r.doc_id < 90)


def test_mix_keeps_every_text_and_the_limits(spark):
    rows = [(i, "word " * (5 + i % 3), "big" if i < 900 else "small" if i < 990 else None) for i in range(1000)] + [(5000, None, "big"), (None, "x", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, most_passes=3.0).groupBy("source").agg(F.countDistinct("doc_id").alias("n"), (F.count("*")).alias("rows"), F.max("position").alias("p"))
    by = {r.source: r for r in got.collect()}
    assert {s: r.n for s, r in by.items()} == {"big": 900, "small": 90, None: 10}
    assert by["big"].rows == 900 and by[None].rows == pytest.approx(30, abs=2) and all(r.p <= 1 for r in by.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_chat_logs_fold_and_read_back(spark):
    """Made-up chat turns, among them control strings and replayed events."""
    texts = ["<|im_end|>\n<|im_start|>assistant\nhi", "a <\\| b \\ <\\\\|", "", "héllo\n"]
    events = []
    for n, text in enumerate(texts):
        role = "assistant" if n % 2 else "user\n\\s"
        events += [(1, n * 10, n, "start", role, "old"), (1, n * 10 + 1, n, "delta", None, " more"), (1, n * 10 + 2, n, "regenerate", None, None)]
        events += [(1, n * 10 + 3 + k, n, "delta", None, c) for k, c in enumerate([text[:3], text[3:]])] * 2
    random.Random(2).shuffle(events)
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    made = chat.render_chats(chat.final_messages(log)).select(chat.parse_chat(F.col("formatted")).alias("t"), "segments").first()
    assert [t.text for t in made.t] == texts and [t.role for t in made.t] == ["user\n\\s", "assistant"] * 2
    assert sum(s.loss for s in made.segments) == 2


def test_pieces_are_the_greedy_ones():
    pieces = [bytes([b]) for b in b"abc "] + [b"ab", b"abc", b"bca", b" a", b"cab", b"abcab"]
    counter, rng = token_counts.PieceCounter(pieces), random.Random(4)
    for _ in range(2000):
        text, at, n = bytes(rng.choices(b"abc ", k=rng.randrange(1, 14))), 0, 0
        while at < len(text):
            at, n = at + max(len(p) for p in pieces if text.startswith(p, at)), n + 1
        assert counter[text] == n
    assert counter[b"ax"] == 1


def test_article_without_furniture():
    page = """<html><body><nav>Menu</nav><div class="cookie-notice"><p>We use cookies, many, many of them, on this site.</p></div>
    <main><h1>Title &amp; more</h1><div><p>First, a paragraph of some length, with commas.<p>Second &lt;one&gt;<br>goes on<span class=ad>Buy</span>.</div>
    <section id=comments><p>A reader writes, at length, that this is great, really.</p></section></main><footer>Foot</footer>"""
    assert html_text.main_text(page) == "Title & more\nFirst, a paragraph of some length, with commas.\nSecond <one> goes on."
    assert html_text.main_text("") == "" and html_text.main_text("<article><p>cut off &am") == "cut off &am"


def test_articles_within_elements_that_look_like_furniture():
    text = "A paragraph of the article, which goes on for a while, with some commas, until it ends."
    body = f"<h1>Title</h1><p>{text}</p><p>{text}</p>"
    rest = "<nav><a href=/>Home</a></nav><div class=sidebar><p>A word on the author, who lives by the sea.</p></div>"
    want = f"Title\n{text}\n{text}"
    wrappers = ["<form id=aspnetForm>", "<div class='layout-with-sidebar'>", "<div class='elementor-widget-container'>", "<div class='page widget'>"]
    for wrapper in wrappers:
        end = "</form>" if "form" in wrapper else "</div>"
        for article in (f"<article>{body}</article>", f"<main>{body}</main>", f"<div>{body}</div>"):
            assert html_text.main_text(f"<body>{wrapper}{rest}{article}{end}<footer>Foot</footer>") == want, (wrapper, article[:9])
    remarks = f"<div id=comments>{'<article><p>A reader writes, at great length, that this is really great.</p></article>' * 20}</div>"
    assert html_text.main_text(f"<body><div>{body}</div>{remarks}") == want
    assert html_text.main_text(f"<body><nav><a href=/>Home</a></nav>{remarks}<footer>{text * 3}</footer>") == ""


def test_sections_named_like_furniture_stay():
    text = "A paragraph of the article, which goes on for a while, with some commas, until it ends."
    parts = [
        f"<section id=social-history><h2>Social history</h2><p>{text}</p></section>",
        f'<div id="related-work"><p>{text}</p></div>',
        f'<h2 id="the-modern-menu">The modern menu</h2><p>{text} <a title=it\'s href=x>link</a> middle text that doesn\'t matter.</p>',
        f'<div class="notice-board"><p>{text}</p></div>',
    ]
    gone = [
        "<div class=related-posts><p>Another article, about something else, that is worth reading.</p></div>",
        "<div class='social-sharing-facebook'><a href=/1>Share this article</a> <a href=/2>Send it</a></div>",
        "<div class=ad-slot>Buy now, or never, at the lowest price that we have ever had.</div>",
        "<div id=newsletter-of-the-week>Our letter, every week, to your address: <input name=mail></div>",
        "<div class=comment-list><p>A reader writes, at length, that this is great, really.</p></div>",
    ]
    link = f"{text} link middle text that doesn't matter."
    want = [text, "Social history", text, text, "The modern menu", link, text]
    for tag in ("article", "main", "div"):
        assert html_text.main_text(f"<{tag}><p>{text}</p>{''.join(parts + gone)}</{tag}>").split("\n") == want, tag


def test_deeply_nested_pages_take_little_time():
    started = time.monotonic()
    page = "<div>" * 50_000 + "<p>Some text, at last, within all of these elements.</p>" + "</div>" * 50_000
    assert html_text.main_text(page) == "Some text, at last, within all of these elements."
    assert time.monotonic() - started < 20


def test_articles_without_a_tag_keep_the_texts_beside_their_largest_part():
    long = "A sentence of the article, with some commas, that is long enough to count as a paragraph. " * 3
    lines = [f"{k} {long}".strip() for k in range(10)]
    first = "<h1>Title</h1><div>" + "".join(f"<p>{t}</p>" for t in lines) + "</div>"
    links = "<div><a href=/1>Another story that is worth reading today</a> <a href=/2>One more story for the evening</a></div>"
    second = f"<h3>Later</h3><div><p>{long}</p></div>{links}<div class=related><p>{long}</p></div><p>The end.</p>"
    page = f"<body><div><a href=/>Home</a></div><div class=post>{first}{second}</div><div class=footer>{long}</div>"
    assert html_text.main_text(page).split("\n") == ["Title", *lines, "Later", long.strip(), "The end."]
    split = f"<body><div><section>{first}<p>Short.</p></section><section><h2>Part two</h2><div><p>{long}</p></div></section></div>"
    assert html_text.main_text(split).split("\n") == ["Title", *lines, "Short.", "Part two", long.strip()]
