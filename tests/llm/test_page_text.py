"""Main text of made-up pages with structures that real pages have."""

import time

import pytest

from tremora.llm.page_text import main_text

BODY = [f"Paragraph {i} of the article, with some words, and more of them." for i in range(4)]
ARTICLE = "".join(f"<p>{p}</p>" for p in BODY)
TEXT = "\n".join(BODY)
THREAD = "".join(f"<div><b>Ann{i}</b><p>I read this, and liked it, a lot, as {i} others did, too.</p></div>" for i in range(30))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<div><p title=John's>First, with a name.</p>{ARTICLE}<p title='x'>Last.</p></div>", f"First, with a name.\n{TEXT}\nLast."),
        (f"<article>{ARTICLE}</article><div class=comments>{THREAD}</div>", TEXT),
        (f"<div><h1>Title</h1>{ARTICLE}</div><section id='reader-comments'>{THREAD}</section>", f"Title\n{TEXT}"),
        (f"<div>{ARTICLE}</div><div class='user-comments'>{THREAD[:500]}</div>", TEXT),
        (f"<div class='legal-notice'><p>All rights, as ever.</p></div><div class=gdpr><p>We ask, first.</p></div><div>{ARTICLE}</div>", TEXT),
        (f"<div class='cookie-consent-message'><p>Cookies, yes?</p></div><main>{ARTICLE}</main>", TEXT),
        (f"<article>{ARTICLE}</article><div><a href=/1><h3>More</h3><p>A teaser, short.</p></a><a href=/2><h3>Other</h3></a></div>", TEXT),
        (f"<header>Site</header><article><header><h1>Headline</h1></header>{ARTICLE}<footer>me</footer></article>", f"Headline\n{TEXT}"),
        (f"<form id=aspnet><h1>Title</h1>{ARTICLE}<select><option>no</option></select></form>", f"Title\n{TEXT}"),
        (f"<a name=top><div>{ARTICLE}</div>", TEXT),
        (f"<svg viewbox=0 /><div>{ARTICLE}</div>", TEXT),
        ("", ""),
        ("</p></div>", ""),
    ],
)
def test_structures(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ['<a href="x>', "<div>", "<p title='", "<b", "</ul>", "<div><p>a</p>", "<a href=x><li>word", "<h1>t</h1><div class=comments>"])
def test_time_grows_in_proportion_to_the_page(part):
    started = time.process_time()
    main_text(part * 40_000)
    assert time.process_time() - started < 6
