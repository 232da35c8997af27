"""Main text of made-up web pages."""

from pyspark.sql import functions as F

from adlens.llm.main_text import Page, page_texts, with_main_text

LONG = " ".join(["word"] * 60)


def page(title, body, comment, extra=""):
    """A made-up page whose parts have no telling names."""
    return (f'<body><div class="q1"><a href=/>Home</a> <a href=/a>About</a></div><div class="q2"><h1>{title}</h1><p>{body}</p></div>'
            f'<div class="q3"><p>{comment}</p></div>{extra}</body>')


def test_page_furniture_and_markup_go_and_blocks_stay():
    html = """<html><head><title>No</title></head><body class="with-sidebar"><div class='site-header'>Site</div><nav>x</nav><form><input>Search</form>
      <div role=banner>Hi</div><div class="post-body" id=p1><h2>T &amp; &lt;b&gt;</h2>text <a href="x">link</a>,&#160;more<br>line
      <p>one<p>two <!-- </p> --> <i>it</i>alic <span class="ad">buy</span><pre>a
        b</pre><ul><li>first<li>second</ul><table><tr><td>c<td>d</table></div>
      <section class="comments"><article class=comment><p>great</p></article></section><script>if (a</b) "</p>"</script>
      <div class=cookieNotice>We</div><aside>more</aside><ul><li><a>x</a><li><a>y</a></ul><footer>f"""
    assert Page(html).text([]).split("\n\n") == ["T & <b>", "text link, more line", "one", "two italic", "a b", "first", "second", "c", "d"]


def test_broken_markup_ends():
    for html, text in (("<", "<"), ("a < b", "a < b"), ("<p", ""), ("<!-- x", ""), ("<div>" * 30_000 + "x", "x"), ("<p>a</b></p></p>b", "a\n\nb"),
                       ("<a x='" * 2000, ""), ("<form><h1>A</h1><p>b</form>", "A\n\nb"), ("<script>x", ""), ("&lt;p&gt; &am &amp", "<p> &am &")):
        assert Page(html).text([]) == text


def test_the_pages_of_a_host_agree_where_the_article_is(spark):
    rows = [(i, f"http://h.example/{i}", page(i, LONG, "short remark")) for i in range(9)]
    rows += [(9, "HTTP://H.example:80/9", page(9, "Tiny.", LONG)), (10, "http://other.example/", page(10, "Tiny.", LONG)),
             (11, None, page(11, LONG, "x")), (12, "http://h.example/12", None), (13, "http://h.example/13", "<div class=q2></div><p>Else"),
             (14, "http://h.example/14", "<p>Unlike the others"), (14, "http://h.example/14", "<p>Unlike the others")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").select(
        "*", F.lit(1).alias("row"), F.lit(2).alias("host"), F.lit("old").alias("text"), F.lit(3).alias("paths"))
    out = with_main_text(pages)
    assert out.columns == ["page_id", "url", "row", "host", "paths", "text", "n_chars"] and out.count() == len(rows)
    found = {r.page_id: r for r in out.collect()}
    assert found[9].text == "9\n\nTiny." and found[3].text == f"3\n\n{LONG}" == found[11].text.replace("11", "3")
    assert found[10].text != "10\n\nTiny."  # alone, a page can't know
    assert [found[i].text for i in (12, 13, 14)] == ["", "", "Unlike the others"] and found[9].n_chars == 8
    assert with_main_text(pages.limit(0)).count() == 0


def test_every_page_has_a_row(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    out = page_texts(spark, sf0001)
    assert out.columns == ["page_id", "url", "text", "n_chars"] and out.count() == pages.count()
    assert out.where("text LIKE '%</%' OR text RLIKE '^\\\\s|track\\\\(' OR n_chars = 0").count() == 0
