"""Page extraction rules on small hand-written pages (made up for the tests),
including styled names, placeholders, quotes, entities and cut-off pages."""

from forumlens.operators.extract import extract

THREAD = """<html><body>
<div><h1 class="p-title-value">Fans &amp; coolers</h1></div>
<article class="message message--post js-post js-inlineModContainer  " data-content="post-1"><div>
  <div><section><div><h4 class="message-name"><a>alice</a></h4></div>
  <div><dl><dt>Joined</dt><dd>Mar 5, 2008</dd></dl></div></section></div>
  <div><div><div><div><article>
    <div class="bbWrapper"><blockquote>quoted</blockquote>line one<br/>
line	two <b>bold</b> tail &lt;ok&gt;</div>
  </article></div></div></div></div>
</div></article>
<article class="message message--post js-post js-inlineModContainer is-unread  " data-content="post-2"><div>
  <div><section><div><h4 class="message-name"><a><span>Styled</span></a></h4></div>
  <div><dl><dt>Joined</dt><dd></dd><dd>5 Mar 2008</dd></dl></div></section></div>
  <div><div><div><div><article><div class="bbWrapper"><a href="/x">link</a></div></article></div></div></div></div>
</div></article>
<article class="message message--post js-post js-inlineModContainer  " data-content="post-3"><div>
  <div><section><div><h4 class="message-name"><a>Null</a></h4></div></section></div>
</div></article>
<a class="pageNav-jump pageNav-jump--next" href="/threads/fans.1/page-2">Next</a>
</body></html>"""

LISTING = """<html><body>
<div class="structItem"><div class="structItem-title"><a href="/threads/a.1/">A</a><a href="/threads/b.2/">B</a></div></div>
<div class="structItem"><div class="structItem-title"><a>no link</a></div></div>
<ul class="topiclist topics"><li><dl><dt><div><a href="./viewtopic.php?t=7&amp;start=10">T &amp; U</a></div></dt></dl></li>
<li><dl><dt><div><a></a></div></dt></dl></li></ul>
<ul><li class="arrow next"><a href="./viewforum.php?f=2&amp;start=20">Next</a></li></ul>
</body></html>"""

BOARD = """<html><body>
<div class="page-body-inner"><div><div class="inner"><div class="postbody"><div>
  <p class="author"><span><strong><a>first</a></strong></span></p>
  <div class="content">hello <b>x</b> there</div></div></div></div></div></div>
<div class="page-body-inner"><div><div class="inner"><div class="postbody"><div>
  <p class="author"><span><strong><a>second</a></strong></span></p>
  <div class="content"><i>lead</i>after</div></div></div></div></div></div>
</body></html>"""


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, http_status int, html string")


def _rows(df):
    return [tuple(r)[1:] for r in df.orderBy("page_id", "position").collect()]


def test_thread_profile(spark):
    pages = _pages(spark, [(1, "https://t.test/threads/fans.1/", 200, THREAD)])
    items, errors = extract(pages, "thread")
    assert _rows(items) == [
        (1, "Fans & coolers", "alice", "line one linetwo   tail <ok>"),
        (2, "Fans & coolers", None, ""),
        (3, "Fans & coolers", None, ""),
    ]
    assert errors.count() == 0


def test_member_and_raw_profiles(spark):
    pages = _pages(spark, [(1, "https://t.test/threads/fans.1/", 200, THREAD)])
    members, _ = extract(pages, "members")
    assert _rows(members) == [
        (1, "Fans & coolers", "alice", "Mar 5, 2008"),
        (2, "Fans & coolers", "Styled", "5 Mar 2008"),
        (3, "Fans & coolers", None, None),
    ]
    raw, _ = extract(pages, "raw")
    assert _rows(raw) == [(1, "Fans & coolers", "alice", "line one\nline\ttwo  tail <ok>"), (2, "Fans & coolers", None, "")]


def test_cut_off_and_missing_pages_are_errors(spark):
    pages = _pages(spark, [(1, "u1", 200, THREAD[:200]), (2, "u2", 503, None), (3, "u3", 200, THREAD)])
    items, errors = extract(pages, "thread")
    assert sorted(r.page_id for r in errors.collect()) == [1, 2]
    assert {r.page_id for r in items.collect()} == {3}


def test_links_and_next(spark):
    pages = _pages(spark, [
        (1, "https://p.test/viewforum.php?f=1", 200, LISTING),
        (2, "https://t.test/threads/fans.1/", 200, THREAD),
    ])
    links, _ = extract(pages, "links")
    assert _rows(links) == [
        (1, "https://p.test/viewforum.php?f=1", "https://p.test/threads/a.1/"),
        (2, "https://p.test/viewforum.php?f=1", "https://p.test/viewtopic.php?t=7&start=10"),
    ]
    nexts, _ = extract(pages, "next")
    assert sorted((r.page_id, r.dst_url) for r in nexts.collect()) == [
        (1, "https://p.test/viewforum.php?f=2&start=20"),
        (2, "https://t.test/threads/fans.1/page-2"),
    ]


def test_board_profiles(spark):
    pages = _pages(spark, [(1, "https://p.test/viewforum.php?f=1", 200, LISTING), (2, "https://p.test/viewtopic.php?t=7", 200, BOARD)])
    topics, _ = extract(pages, "board_topics")
    assert _rows(topics) == [(1, "T & U", "https://p.test/viewtopic.php?t=7&start=10"), (2, None, None)]
    posts, _ = extract(pages, "board_posts")
    assert _rows(posts) == [(1, "first", "hello "), (2, "second", None)]
