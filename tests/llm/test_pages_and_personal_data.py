"""Main text and repeated lines of pages; personal data against plain patterns."""

from __future__ import annotations

import random
import re
import time

import pytest

from cartwright.llm.main_text import extract_main_text, main_text, visible_text
from cartwright.llm.personal_data import find_personal_data, iban_valid, luhn_valid, personal_spans
from cartwright.llm.site_lines import drop_site_lines

PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="with-sidebar"><nav><a href="/">Home</a></nav>
<div class="ad">Buy &amp; save</div><article><header><h1>A  title</h1></header><p>First&nbsp;part <b>bold<br>next<p>Fish &amp; chips
<script>var t="</p>";</script><div id="comments"><p>Nice!</p></div><p>Of.</p></article><footer>&copy; me</footer>"""


def test_main_text_of_marked_and_unmarked_pages():
    assert main_text(PAGE) == "A title\nFirst part bold next\nFish & chips\nOf."
    text = "A sentence of the article that is long enough to stand out."
    soup = f"<div><a href=x>Home</a></div><div><a href=y>News</a></div><p>{text}</p><p>{text}</p><p>End.</p><div><a>More</a></div>"
    assert main_text(soup) == f"{text}\n{text}\nEnd."
    assert [main_text(x) for x in (None, "", "<p>", "<", "<script>x")] == [""] * 5
    assert main_text("<article>" + "<p>word</p>" * 50_000) == "\n".join(["word"] * 50_000)


def test_all_lines_of_an_article_are_kept():
    text = "A sentence of the article that is long enough to stand out, and then some more of it."
    assert main_text(f"<article><h1><a>Title</a></h1><p>{text}</p><p><a>Source</a></p></article>") == f"Title\n{text}\nSource"
    assert main_text("<main><p><a>One</a><p><a>Two</a></main>") == "One\nTwo"
    items = "".join(f"<li>item {i}</li>" for i in range(6))
    page = f"<div><a>Home</a></div><div><h1>Title</h1><p>By A. B.</p><p>May 1</p><p>4 min</p><p>{text}</p><ul>{items}</ul></div><div>(c) us</div>"
    assert main_text(page).split("\n") == ["Title", "By A. B.", "May 1", "4 min", text, *(f"item {i}" for i in range(6))]


def test_only_whole_names_make_an_aside():
    for name in ("post has-sidebar", "post no-comments", "comments"):
        assert main_text(f'<article class="{name}"><p>Text</article>') == "Text"
    assert main_text('<article><h2 id="related">Related</h2><section id="social-policy">Policy</section></article>') == "Related\nPolicy"
    assert main_text('<article><div class="x share-buttons">Share</div><div id="cookieBanner">OK?</div>Text</article>') == "Text"


@pytest.mark.parametrize("name", [
    "reader-comments", "user-comments", "post-comments", "comment-list", "article-sidebar", "gdpr-banner", "google-ad", "author-notice",
    "advertising", "alert", "readerComments"])
def test_the_last_word_of_a_name_makes_an_aside(name):
    assert main_text(f'<main><h1>Title</h1><p>Text</p><div class="{name}"><p>Gone</div><p>End</main>') == "Title\nText\nEnd"


@pytest.mark.parametrize("name", ["has-sidebar", "no-comments", "social-policy", "ad-free-story", "content-with-sidebar", "commentary"])
def test_other_words_of_a_name_make_no_aside(name):
    assert main_text(f'<main><h1>Title</h1><div class="{name}"><p>Text</div></main>') == "Title\nText"


def test_windows_choose_among_marked_articles():
    text = "A sentence of the article that is long enough to stand out, and then some more of it."
    teasers = "".join(f"<article><h3><a>Story {i}</a></h3></article>" for i in range(4))
    article = f"<article><h1>Title</h1><p>{text}</p><p>{text}</p><p><a>Source</a></article>"
    for page in (article, f"{teasers}{article}", f"{article}{teasers}", f"{teasers}{article}{teasers}"):
        assert main_text(f"<main>{page}</main>") == f"Title\n{text}\n{text}\nSource"
    assert main_text(f"<main>{teasers}<h1>Title</h1><p>By A. B.</p><article><p>{text}</article></main>") == f"Title\nBy A. B.\n{text}"


@pytest.mark.parametrize("junk", ["<a ", '<a "', "</ ", "<a>x", "<p <", "<!-"])
def test_time_follows_the_length_of_broken_markup(junk):
    start = time.process_time()
    main_text("<p>Text" + junk * 100_000)
    assert time.process_time() - start < 5


def test_asides_without_an_end_tag_end_with_the_next_element():
    assert main_text('<article><p class="notice">Old<p>Next<p>Last</article>') == "Next\nLast"
    assert main_text('<article><p class="notice">Old<div>Next</div></article>') == "Next"
    assert main_text('<article><ul><li class="ad">Buy<ul><li>now</ul><li>One</ul><ul><li class="ad">Buy</ul>Two</article>') == "One\nTwo"
    assert main_text('<article><dl><dt class="ad">Buy<dd>One</dl></article>') == "One"


def test_page_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c", PAGE, "x"), (None, None, None, "y")], "page_id long, url string, html string, text string")
    got = extract_main_text(pages).collect()
    assert [(r.page_id, r.url, r.text) for r in got] == [(1, "http://a.b/c", main_text(PAGE)), (None, None, "")]
    assert extract_main_text(pages.limit(0)).count() == 0
    assert "Home" in visible_text(PAGE) and "var" not in visible_text(PAGE)


def test_site_lines_are_judged_by_host(spark):
    rows = [(i, f"https://A.org/{i}", f"menu\nown {i}\n\n menu ") for i in range(8)] + [(i, f"http://b.org/{i}", f"menu\nb{i}") for i in (8, 9)]
    rows += [(10, None, "menu"), (11, "http://a.org/x", None), (11, "http://a.org/x", "menu")]
    got = drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, text string")).collect()
    expected = [(i, f"own {i}", 3, 2) for i in range(8)] + [(8, "menu\nb8", 2, 0), (9, "menu\nb9", 2, 0), (10, "menu", 1, 0), (11, "", 0, 0), (11, "", 1, 1)]
    assert sorted((r.page_id, r.text, r.n_lines, r.n_dropped) for r in got) == sorted(expected)


def test_hosts_of_urls_that_are_not_well_formed(spark):
    # The user name and password are made up for the test.
    urls = ["http://my_site.example.com/{}", "HTTP://My_Site.example.com/a b|{}%", "my_site.example.com/{}", "//me:pw@my_site.example.com:80?{}"]
    rows = [(i, url.format(i), f"menu\nown {i}") for i, url in enumerate(urls)]
    rows += [(10 + i, url, "menu") for i, url in enumerate(["/a/b", "mailto:a@my_site.example.com", "about:blank", "file:///x", ""])]
    got = drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, text string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(i, f"own {i}") for i in range(4)] + [(i, "menu") for i in range(10, 15)]


def plain_spans(text):
    found = [(m.start(), m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m[0].split("."))]
    found += [(m.start(), m.end(), "card") for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
              if 12 <= len(d := re.sub(r"\D", "", m[0])) <= 19 and luhn_valid(d)]
    found += [(m.start(), m.end(), "phone") for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
              if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return sorted(found)


def test_base_spans_equal_plain_patterns():
    r = random.Random(6)
    for _ in range(30_000):
        text = "".join(r.choice("a@.-+1 9@.%é()b2") for _ in range(r.randint(1, 40)))
        assert sorted(s[:3] for s in personal_spans(text) if s[3] == 1.0) == plain_spans(text)


def test_checksums_context_and_long_runs():
    # The account, card and phone numbers are published examples.
    assert luhn_valid("4111111111111111") and not luhn_valid("4111111111111112")
    assert iban_valid("GB82WEST12345698765432") and not iban_valid("GB83WEST12345698765432")
    def kinds(text):
        return [s[2] for s in personal_spans(text)]

    assert kinds("pay GB82 WEST 1234 5698 7654 32 now") == ["iban"]
    for after in (" BIC", " 500", " DE89 3704 0044 0532 0130 00"):
        text = "GB82 WEST 1234 5698 7654 32" + after
        assert [text[a:b] for a, b, kind, _ in personal_spans(text) if kind == "iban"] == [text[:27], *[after[1:]] * (len(after) > 5)]
    assert kinds("call 020 7946 0018") == ["local_phone"] and kinds("item 020 7946 0018") == []
    assert personal_spans("a" * 300_000 + " " + "1" * 300_000 + "@") == []
    assert [s[2] for s in personal_spans("0" * 5000 + "1.2.3.4")] == ["ip"]


def test_secrets_need_a_word_that_names_them():
    key = "4d44c79e8bf7c55759c4958dd60ed83d2ef8cd4e"  # made up for the test
    for text, found in ((f'token = "{key}"', 1), (f"API_KEY={key.upper()}", 1), (f"commit {key}", 0), (f"token {'a' * 40}", 0), ("token a1b2c3", 0)):
        assert [s[2] for s in personal_spans(text)] == ["secret"] * found


def test_spans_near_very_many_others():
    # A contact list with numbers made up for the test.
    text = "".join(f"tel 030 {k:07d} or +49 30 {k:09d}\n" for k in range(50_000))
    start = time.process_time()
    kinds = [s[2] for s in personal_spans(text)]
    assert kinds.count("phone") == kinds.count("local_phone") == 50_000
    assert time.process_time() - start < 10


def test_personal_data_table(spark, make_docs, odd_rows):
    got = find_personal_data(make_docs([*odd_rows, (50, "é a.b@c.org")])).collect()
    assert len(got) == len(odd_rows) + 1
    assert [(s.start, s.end, s.kind) for r in got for s in r.spans] == [(2, 11, "email")]
