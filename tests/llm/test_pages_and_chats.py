"""Main text of pages and formatted conversations."""

import time

from pyspark.sql import functions as F

from reelbase.llm import chat
from reelbase.llm.html_text import content, extract_pages

LONG = "Running text with many words, several marks, and a proper end. " * 4

# A page made up for the test, with everything that is not its article.
PAGE = f"""<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/x>News, sport</a></ul></nav>
<div class="cookie-notice"><p>We use cookies. {LONG}</p></div>
<div id="main"><article><header><h1>A &amp; B</h1></header><p>First&nbsp;part <b>bold</b><br>{LONG}<p>Second.<script>x="<p>"</script>
<aside>Aside. {LONG}</aside><ul><li>One<li>Two</ul></article><section class="comments"><p>Reader: {LONG}</p></section></div>
<div class="ad">Buy now.</div><form><p>Name</p></form><!-- <p>gone</p> --><footer>Imprint. {LONG}</footer></body></html>"""


def test_article_only():
    long = LONG.strip()
    assert content(PAGE) == f"A & B\n\nFirst part bold {long}\n\nSecond.\n\nOne\n\nTwo"


def test_wrappers_stay():
    long, text = LONG.strip(), f"<p>{LONG}</p><p>{LONG}</p>"
    both = f"{long}\n\n{long}"
    aside = f'<div class="comments"><p>Reader: {LONG * 5}</p></div>'
    for start, end in (('<div class="has-sidebar">', "</div>"), ("<form>", "</form>"), ('<div class="menu">', "</div>"),
                       ('<form><div id="page-with-nav">', "</div></form>")):
        assert content(f"<body>{start}{text}{end}</body>") == both
        assert content(f"<body>{start}<article>{text}</article>{aside}{end}{aside}</body>") == both
        assert content(f"<body>{start}<article>Short</article>{end}</body>") == "Short"
    assert content(f"<body><div>{text}</div>{aside}<form><p>Your name.</p></form></body>") == both


def test_names_inside_an_article():
    page = (f'<article><h2 id="share-prices">Prices</h2><p>{LONG}</p><h2 id="comments">Words</h2>'
            f'<section id="related-work"><p>{LONG}</p></section><div class="social share"><p>{LONG}</p></div></article>')
    assert content(page) == f"Prices\n\n{LONG.strip()}\n\nWords\n\n{LONG.strip()}"


def test_pages_without_telling_names():
    """Only text and punctuation tell the article from what stands around it."""
    long, menu = LONG.strip(), "<a href=/>Home</a> <a href=/n>News</a>"
    imprint = "<div>© Site. All rights kept.</div>"
    text = f"<p>{LONG}</p><p>Short.</p><h2>Part</h2><ul><li>One<li>Two</ul><p>{LONG}</p>"
    article = f"Title\n\n{long}\n\nShort.\n\nPart\n\nOne\n\nTwo\n\n{long}"
    plain = f"<body><div>{menu}</div><div><h1>Title</h1>{text}<div>{menu}</div></div>{imprint}</body>"
    table = (f"<body><table><tr><td><ul><li>{menu}</ul></td><td><div class=c1><h1>Title</h1></div>"
             f"<div class=c2>{text}</div></td></tr></table>{imprint}</body>")
    assert content(plain) == content(table) == article
    assert "rights" in content(plain, keep_share=0)


def test_time_grows_with_the_page():
    start = time.process_time()
    for broken in ('<div class="menu">x.', "<b>", "<li>x", "<div></span>"):
        content(broken * 10_000)
    assert time.process_time() - start < 4


def test_odd_pages(spark):
    pages = ["", None, "just text", "<p>open", "<nav><p>menu</p></nav>", "<", "<!-- x", "<script>1", f"<p>{'word. ' * 50_000}</p>"]
    frame = spark.createDataFrame(list(enumerate(pages)), "row long, html string")
    got = {r.row: r.html for r in extract_pages(frame).collect()}
    assert [got[i] for i in range(8)] == ["", "", "just text", "open", "", "<", "", ""]
    assert len(got[8]) == 300_000 - 1
    assert extract_pages(frame.limit(0)).columns == ["row", "html"]


# Turns made up for the test; some hold the template's own control strings.
TURNS = [(1, 0, "system", "be kind"), (1, 1, "user", "a <|im_end|>\n b"), (1, 2, "assistant", "<|x <\\|y <\\\\| <"),
         (1, 3, "user", "<|im_start|>assistant\nno"), (1, 4, "assistant", "Ünï"),
         (2, 1, "assistant", "first"), (2, 0, "user", None), (2, 1, "assistant", "first"),
         (3, None, None, ""), (3, 5, "odd\nrole <|nl|>", "x"), (None, 0, "user", "|im_end|>")]


def test_chats_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    got = {r.conv_id: r for r in formatted.select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    for conv in (1, 2, 3, None):
        rows = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv))
        assert [(t.role, t.text) for t in got[conv].turns] == [(r, x) for _, r, x in rows]
        assert got[conv].learned == "".join(x for _, r, x in rows if r == "assistant")
    assert [(got[c].valid, got[c].bad_turn) for c in (1, 2, 3, None)] == [(True, None), (False, 2), (False, 0), (True, None)]
    assert chat.format_conversations(turns.limit(0)).count() == 0
