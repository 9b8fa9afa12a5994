import numpy as np

from fxspark.llm import html_extract
from fxspark.llm.html_extract import extract_text, page_blocks, shared_sequences, stretches, unique_runs

PAGE = """<!doctype html><html class="has-sidebar"><head><title>T</title><style>p{}</style></head><body>
<nav><ul><li>Home</ul></nav><!-- ad --><div class="cookie-notice">We use cookies</div>
<article class="post"><h1>Head &amp;  line</h1><p><b>one
 two<br>three<p>1 &lt; 2&nbsp;&copy;</p><div class="ad">Buy</div><script>var t="</p>";</script>
<form><input>Name</form><ul><li>a<li>b</ul><section id="comments"><p>First!</p></section></article>
<aside>Also</aside><footer>End</footer></body></html>"""


def pages(spark, rows):
    return spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, text string")


def test_main_content(spark):
    rows = [(1, "http://a.example/1", PAGE), (2, None, None), (3, "http://a.example/3", ""), (4, "http://a.example/4", "<article><nav>x</nav></article>"), (5, "x", "<article>" + "<p>word</p>" * 20_000), (1, "http://a.example/1", PAGE)]
    found = sorted((r.page_id, r.text) for r in extract_text(pages(spark, rows)).collect())
    text = "Head & line\n\none two three\n\n1 < 2 ©\n\na\n\nb"
    assert found == [(1, text), (1, text), (2, ""), (3, ""), (4, ""), (5, "\n\n".join(["word"] * 20_000))]
    assert extract_text(pages(spark, [])).collect() == []


def test_pages_without_marked_content_lose_what_their_host_repeats(spark):
    menu, end = "Home News Sport Weather Travel About Contact", "All rights are reserved by the made up paper"
    rows = [(k, f"https://news.example/{k}", f"<div>{menu}</div><div>{k} is a story about {k}</div><p>{end}</p>") for k in range(4)]
    rows.append((9, "https://other.example/", f"<div>{menu}</div>"))
    found = {r.page_id: r.text for r in extract_text(pages(spark, rows)).collect()}
    assert found == {**{k: f"{k} is a story about {k}" for k in range(4)}, 9: menu}


def test_equal_pages_do_not_erase_each_other():
    blocks, named = page_blocks("<p>the same text of more than six words</p>")
    assert not named and unique_runs([blocks, blocks]) == [blocks, blocks]


def test_repeated_words_are_found_in_a_large_vocabulary():
    shared = [f"menu{k}" for k in range(8)]
    pages = [[" ".join(f"p{page}w{k}" for k in range(20_000)), " ".join(shared)] for page in range(3)]
    assert unique_runs(pages) == [page[:1] for page in pages]
    assert unique_runs([["a b c"], ["a b c d e"], []]) == [["a b c"], ["a b c d e"], []]


def test_large_hosts_lose_the_same_text_as_small_ones(spark, monkeypatch):
    rows = []
    for k in range(120):
        notice = f"<p>made up notice number {k // 2} which only two pages share</p>"  # its pages mostly lie in different parts
        rows.append((k, f"https://news.example/{k}", f"<div>Home News Sport Weather Travel About Contact</div><p>{' '.join(f's{k}w{n}' for n in range(30))}</p>{notice}"))
    rows += [(200 + k, f"https://news.example/copy{k}", "<p>an equal page with more than six words</p>") for k in range(9)]
    rows.append((300, "https://other.example/", "<div>Home News Sport Weather Travel About Contact</div>"))
    rows += [(400 + k, f"https://short.example/{k}", f"<p>only {k} words</p>") for k in range(60)]
    small = {r.page_id: r.text for r in extract_text(pages(spark, rows)).collect()}
    monkeypatch.setattr(html_extract, "TASK_WORDS", 100)
    large = {r.page_id: r.text for r in extract_text(pages(spark, rows)).collect()}
    assert large == small and len(large) == len(rows)
    assert large[7] == " ".join(f"s7w{n}" for n in range(30)) and large[203] == "an equal page with more than six words"


def test_suffix_arrays_over_stretches_find_what_pages_share():
    rng = np.random.default_rng(5)
    pages = [rng.integers(0, 4, n).astype(np.uint64) for n in (0, 5, 6, 300, 400, 5, 500)]

    def windows(words):
        return [words[k : k + 6].tobytes() for k in range(len(words) - 5)]

    words, page = np.concatenate(pages), np.repeat(np.arange(len(pages)), [len(p) for p in pages])
    keys, starts, ends = stretches(words, page)
    assert [w for a, b in zip(starts, ends, strict=True) for w in windows(words[a:b])] == [w for p in pages for w in windows(p)]
    found = set()
    for slot in range(3):
        own = np.flatnonzero(keys % np.uint64(3) == slot)
        texts = [words[starts[k] : ends[k]] for k in own]
        at, names = shared_sequences(np.concatenate(texts), np.array([len(t) for t in texts]), page[starts[own]])
        found |= set(zip(page[starts[own[at]]].tolist(), names.tolist(), strict=True))
    held = {}
    for k, p in enumerate(pages):
        for w in windows(p):
            held.setdefault(w, set()).add(k)
    assert len(found) == sum(len(p) for p in held.values() if len(p) > 1) > 100
    assert all(len(x) == 0 for n in (0, 1, 2, 5) for x in stretches(words[:n], page[:n]))


def test_articles_in_wrappers_whose_names_mention_other_parts():
    def text(html):
        return page_blocks(html)[0]

    for wrapper in ('<div class="layout with-sidebar">', '<div class="has-comments">', '<div id="page-header-fixed">', "<form>"):
        assert text(f"{wrapper}<p>Skipped</p><article><p>Told</p></article><p>Skipped</p></div></form>") == ["Told"]
    assert text('<div class="overlay"><main><p>Told</p></main></div>') == ["Told"]
    for wrapper in ("comment-list", "related-posts", "sidebar"):
        assert text(f'<article>Told</article><div class="{wrapper}"><article>Other</article></div>') == ["Told"]
    assert text('<article>Told<div class="post-footer"><article>Other</article></div></article>') == ["Told"]
    assert text("<div hidden><article>Other</article></div><article>Told</article>") == ["Told"]


def test_elements_without_end_tags_end_where_the_next_starts():
    def text(html):
        return page_blocks(f"<article>{html}</article>")[0]

    assert text('<p class="ad">Buy<p>Told') == text('<p class="ad"><b>Buy<div>Told</div>') == ["Told"]
    assert text('<ul><li class="ad">Buy<ul><li>Now</ul><li>Told</ul>') == ["Told"]
    assert text('<dl><dt>Word<dd class="ad">Buy<dt>Told</dl>') == ["Word", "Told"]
    assert text('<table><tr class="ad"><td>Buy<tr><td class="ad">Buy<td>Told<table><tr><td>in</table>after<tbody><tr><td>end</table>') == ["Told", "in", "after", "end"]
    assert page_blocks("<head><title>T</title><body><article>Told</article>")[0] == ["Told"]


def test_names_made_of_an_articles_own_words_mark_no_part():
    for kept in ('h2 id="related-work"', 'h2 id="social-history"', 'h2 id="search"', 'p class="notice-period"', 'section id="comments-on-the-plan"'):
        assert page_blocks(f"<article><{kept}>Told</{kept.split()[0]}></article>")[0] == ["Told"], kept
    for cut in ('div class="related-posts"', 'section id="comments"', 'div class="ad-slot-3"', 'div id="share_buttons"', 'ul class="comment-list"'):
        assert page_blocks(f"<article>Told<{cut}>Cut</{cut.split()[0]}></article>")[0] == ["Told"], cut
