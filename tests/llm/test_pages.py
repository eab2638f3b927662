"""Article extraction and web archives, over made-up pages."""

import base64
import gzip
import hashlib

from folio.llm import article, warc


def page(body: str, side: str = "") -> str:
    return (f'<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="post-7"><h1>Title</h1>{body}'
            f'<div class="ad">Buy!</div><section class="comments"><p>First!</p></section></div><div class="extra">{side}</div><footer>(c)</footer>')


def test_pages_of_a_host_agree_on_the_place(session):
    pages = [(i, f"http://a.example/{i}", page(f"<p>Text&nbsp;{i} &amp; more<br>of it.<p>Second   <b>part</b></p>")) for i in range(5)]
    pages += [(9, "http://a.example/9", page("<p>Hi.</p>", "<p>" + "A very long aside. " * 30)), (10, None, None), (11, "x", "plain")]
    found = {r["page_id"]: r["text"] for r in article.article_texts(session.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title\nText 3 & more of it.\nSecond part"
    assert found[9] == "Title\nHi." and found[10] == "" and found[11] == "plain"


def test_end_tags_close_what_is_open_inside():
    for tag in ("nav", "header", "aside", "form", "button"):
        html = f"<body><{tag}><div>Menu</{tag}><article><p>The text.</p></article></body>"
        assert article.article_text(html, article.best_path(article.text_blocks(html))) == "The text."


def own_text(html: str) -> str:
    return article.article_text(html, article.best_path(article.text_blocks(html)))


def test_names_of_wrappers_do_not_hide_an_article():
    text, more = "<p>" + "The text. " * 9 + "</p>", '<div class="comments"><p>First!</p></div><ul class="related"><li>More</ul>'
    for start in ('<div class="content has-sidebar">', '<div class="no-sidebar"><article>', '<div id="page-with-comments"><main>',
                  '<article class="with-comments">', '<article><div class="text has-sidebar">', '<ul class="widget"><li><div>'):
        assert own_text(f"<body>{start}{text}{more}") == ("The text. " * 9).strip(), start
    assert own_text('<body><p class="notice">Closed.</p></body>') == ""


def test_an_article_in_several_containers_is_whole():
    parts = f'<div class="intro">{"Intro. " * 6}</div><div class="text">{"Text. " * 16}</div>'
    whole = f'{("Intro. " * 6).strip()}\n{("Text. " * 16).strip()}'
    assert own_text(f'<body><div class="post"><h2>Title</h2>{parts}</div><div>(c) us</div></body>') == f"Title\n{whole}"
    assert own_text(f"<body>{parts}") == whole
    assert own_text(f'<body><div class="has-sidebar"><h2>Title</h2>{parts}<div class="sidebar">Buy!</div></div>') == f"Title\n{whole}"


def test_articles_inside_a_form_and_their_headings_stay():
    body = f'<h1>Title</h1><p class="teaser">The lead.</p><p>{"The text. " * 9}</p><h2 id="related-work">Related work</h2><p>{"More. " * 9}</p>'
    whole = f'Title\nThe lead.\n{("The text. " * 9).strip()}\nRelated work\n{("More. " * 9).strip()}'
    rest = '<nav><a href="/">Home</a></nav><form class="search"><label>Find</label> Search here</form>', '<div class="comments"><p>First!</p></div><footer>(c)</footer>'
    for start, stop in (("<article>", "</article>"), ('<div class="post">', "</div>")):
        article_ = f"{rest[0]}{start}{body}{stop}{rest[1]}"
        assert own_text(f"<body>{article_}") == whole
        assert own_text(f'<body><form id="aspnetForm" action="/">{article_}</form>') == whole
    assert own_text(f'<body><form action="/">{body}</form>') == whole


def test_a_title_in_a_header_belongs_to_its_article():
    text = ("The text. " * 9).strip()
    for article_ in (f"<header><h1>Title</h1></header><p>{text}</p>", f'<header><h1>Title</h1></header><div class="body"><p>{text}</p></div>'):
        assert own_text(f'<body><header><h1>Site</h1></header><div class="post">{article_}</div>') == f"Title\n{text}"
    site = '<header><h1><a href="/">Site</a></h1></header>', '<header><h2>Site</h2><nav><a href="/">Home</a></nav></header>'
    for header in site:
        assert own_text(f'<body><div class="page">{header}<div class="post"><h1>Title</h1><p>{text}</p></div></div>') == f"Title\n{text}"


def test_hosts_with_many_pages_are_shared_out(session, monkeypatch):
    pages = session.createDataFrame([(i, f"http://a.example/{i}", page(f"<p>Text {i}</p>"), 5, "x") for i in range(20)],
                                    "page_id long, url string, html string, host int, text string")
    texts = lambda: {r["page_id"]: (r["text"], r["host"]) for r in article.article_texts(pages).collect()}
    few = texts()
    monkeypatch.setattr(article, "FEW_HOSTS", 0)
    assert texts() == few == {i: (f"Title\nText {i}", 5) for i in range(20)}
    assert article.article_texts(pages.limit(0)).count() == 0


def test_archives_keep_each_payload_once(session, tmp_path):
    pages = [(5, "http://b/ 5", "same\r\n\r\nWARC/1.1"), (3, None, "same\r\n\r\nWARC/1.1"), (4, "u", "é"), (6, "u", None), (7, "u", ""), (4, "u", "é")]
    warc.write_archives(session.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    records = warc.read_archives(session, str(tmp_path / "a")).collect()
    assert sorted((r["page_id"], r["record_type"], r["refers_to"]) for r in records if r["page_id"] != 4) == [
        (3, "response", None), (5, "revisit", 3), (6, "response", None), (7, "revisit", 6)]
    html = {i: h or "" for i, _, h in pages}
    for r in records:
        payload = html[r["page_id"]].encode()
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode() and r["payload_bytes"] == len(payload)
        assert r["record_type"] == "revisit" or r["html"] == html[r["page_id"]]


def test_revisits_without_their_response_have_no_payload(session, tmp_path):
    pages = [(1, "u", "lost"), (2, "u", "lost"), (3, "u", "kept"), (4, "u", "kept")]
    warc.write_archives(session.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "a"))
    (tmp_path / "b").mkdir()
    for i, file in enumerate((tmp_path / "a").glob("*.gz")):
        damaged = gzip.decompress(file.read_bytes()).replace(b"\r\n\r\nlost", b"\r\n\r\nlast")  # damaged for the test
        (tmp_path / "b" / f"{i}.gz").write_bytes(gzip.compress(damaged))
    found = {r["page_id"]: r["payload_bytes"] for r in warc.read_archives(session, str(tmp_path / "b")).collect()}
    assert found == {1: 4, 2: None, 3: 4, 4: 4}
