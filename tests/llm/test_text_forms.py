"""Token counts against the vocabulary's own library, and the layout of web pages."""

import os
import time

import tokenizers

from driftloop.llm.html_text import extract_text, page_text
from driftloop.llm.token_counts import count_tokens


def test_token_counts_equal_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    odd = ["", None, "Hello there, world's end  \n\n x", "aaaaaaaaaaaaaaaaaaaaaaa" * 40, "été 123456 ½ 漢字 🙂🙂", "a<|endoftext|>b <|endoftext|>", "!!!!!!???***\t\t", "  x y", "don't DON'T", "a\x0b\x1c\x1f b \x00\x7f  \r\n c  ", "é\x1c \x85\xa0 x"]
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(texts(list(enumerate(odd))), path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(odd)}


def test_layout():
    assert page_text("<title>no</title><p>One <b>two</b>\n three<p>Four<br>five &amp; six") == "One two three\n\nFour\nfive & six"
    assert page_text("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>") == "- a\n- b\n  1. c\n  2. d"
    assert page_text("<table><tr><th>Name<th>Size<tr><td>apple<td>1</table>end") == "Name   Size\napple  1\n\nend"
    assert page_text("<div hidden>no</div><i style='display: none'>no</i><script>no</script>yes<!-- no -->") == "yes"
    assert page_text("<pre>\n a\n   b</pre>") == " a\n   b"
    assert page_text(None) == page_text("<p></p></div></td>") == ""
    assert page_text("<div>" * 5000 + "deep") == "deep"


def test_head_without_end_tag():
    assert page_text("<html><head><title>t</title><body><p>text</body></html>") == "text"
    assert page_text("<head><meta charset=utf-8><style>no</style>\n<h1>text</h1>") == "text"
    assert page_text("<head><title>t</title>text <b>more</b>") == "text more"
    assert page_text("<head><noscript><img src=x>no</noscript><template><p>no</template></head>text") == "text"


def test_tables_keep_rows_with_long_cells():
    long = "word " * 20 + "end"
    assert page_text(f"<table><tr><td>a<td>{long}<td>1<tr><td>bcd<td>x<br>y<td>2</table>") == f"a    {long}  1\nbcd  x  2\n     y"
    assert page_text("<table><tr><td><h1>Menu</h1>one<td>two</table>") == "Menu\n\none\ntwo"
    assert page_text("<table><tr><td><table><tr><td>a<td>b</table><td>c</table>") == "a  b\nc"


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a", "old"), (2, None, None, None)], "page_id bigint, url string, html string, text string")
    assert [tuple(r) for r in extract_text(pages).collect()] == [(1, "u", "a"), (2, None, "")]


def test_preformatted_text_keeps_its_lines_with_tags_inside():
    assert page_text("<pre>x <b>y</b> z\n  <i>in</i>dent\n\nend</pre>after") == "x y z\n  indent\n\nend\n\nafter"
    assert page_text("a<textarea> b\n  c</textarea>d") == "a\n b\n  c\nd"


def test_cells_that_span_rows_keep_the_columns_below():
    assert page_text("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>") == "a  b  c\n   d  e\nf  g"
    assert page_text("<table><tr><td>a<td rowspan=9>b<tr><td>c<tr><td>d<td>e</table>") == "a  b\nc\nd     e"


def test_text_after_a_closed_drawing_stays():
    assert page_text("a <svg/> b <svg><path/><text>no</text></svg> c <math/>d") == "a b c d"


def test_deep_nesting_takes_linear_time():
    """Twenty times the depth must not take four hundred times as long."""
    def seconds(depth):
        start = time.process_time()
        assert page_text("<div>" * depth + "deep") == "deep"
        return time.process_time() - start
    assert seconds(40_000) < 100 * max(seconds(2000), 0.005)
