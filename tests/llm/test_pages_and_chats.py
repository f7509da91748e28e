from pyspark.sql import Row
from pyspark.sql import functions as F

from souk.llm.chat_format import format_chats, gathered_turns, read_turns
from souk.llm.html_text import extract_text, visible_text


def test_layout_of_pages():
    page = "<head><title>T</title></head><p>One <b>two</b>  three<p>Four<br>five<ul><li>a<li>b<ul><li>c</ul><li>e</ul><table><tr><th>Name<th>N<tr><td>long name<td>1</table>"
    assert visible_text(page) == "One two three\n\nFour\nfive\n\n- a\n- b\n  - c\n- e\n\nName       N\nlong name  1"
    assert visible_text("a<div hidden>b</div><script>'</p>'</script><i style='display:none'>c</i> &lt;d") == "a <d"
    assert visible_text("<details>b<summary>a</summary>c<p>d</details><details open><summary>e</summary>f</details>") == "a\ne\nf"
    assert visible_text("<pre>a\n  <b><i><u><s>b\n c</s></u></i></b></pre><p class=don't>d 'e'<a title='>'>f</a>") == "a\n  b\n c\n\nd 'e'f"
    assert visible_text("<p>" + "a<b>" * 100_000) == "a" * 100_000
    assert visible_text("a<br>b<br><br>c<br></div><div>d<!-- e") == "a\nb\n\nc\nd"
    assert visible_text("<a " * 100_000) == ("<a " * 100_000).strip()
    assert visible_text("x < y <unclosed") == "x < y <unclosed" and visible_text("</p></div>z") == "z"


def test_pages_may_leave_out_tags_around_the_body():
    assert visible_text("<head><title>T</title><p>Hello<p>you") == "Hello\n\nyou"
    assert visible_text("<html><head><meta charset=utf-8><script>x</script>\n Hello <b>you</b></html>") == "Hello you"
    assert visible_text("<head><title>T</title><br>a</head><body>b") == visible_text("<head></head><br>a<body>b") == "a\nb"


def test_attribute_values_hide_nothing():
    assert visible_text("""<body class="x hidden y"><a title="the hidden cost">a</a> <i data-note='style="display:none"'>b</i><b HIDDEN>c</b><b style="color:red; display: none">d</b>""") == "a b"
    assert visible_text("<details title='an open door'><summary>a</summary>b</details><ol data-x=' start=5'><li>c</ol>") == "a\n\n1. c"


def test_charts_and_menus_show_text():
    assert visible_text("<p>Sales <svg><title>t</title><defs/><rect x='1'/><text>Jan</text><text>Feb</text></svg> end") == "Sales\nJan\nFeb\nend"
    assert visible_text("Size <select><option>S<option selected>M</option><option>L</select> now") == "Size M now"
    assert visible_text("<select><option disabled>-<option>S<option>M</select>") == "S"
    assert visible_text("<select multiple><optgroup><option>S<optgroup><option>M</select>") == "S\nM"


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<b>" * 3000 + "deep")], "page_id bigint, html string").withColumn("text", F.lit("old"))
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()] == ["", "", "deep"]
    assert extract_text(pages.where("false")).count() == 0


def test_chats_can_be_read_back(spark):
    # Made up for the test: texts that look like the format's own marks.
    texts = ["a####b", "\\:\\\\.", " </turn>\n", "x: y:  ", "###", None, "", "\\", "#\\.#", "</turn></turn>"]
    roles = ["user: x", "assistant", None]
    records = spark.createDataFrame([
        Row(messages=[Row(role=r, content=t) for r in roles for t in texts], prompt=None, response=None, formatted=1),
        Row(messages=None, prompt="p", response="r", formatted=2), Row(messages=None, prompt="p", response=None, formatted=3),
    ], "messages array<struct<role:string,content:string>>, prompt string, response string, formatted int")
    first, second, third = format_chats(records).select(read_turns(F.col("formatted"), F.col("loss_mask")).alias("turns")).collect()
    assert [(t.role, t.text) for t in first.turns] == [(r or "", t or "") for r in roles for t in texts]
    assert "".join(t.learnt for t in first.turns) == "".join(t or "" for t in texts)
    assert [t.learnt for t in second.turns] == ["", "r"] and third.turns is None


def test_turns_are_gathered_in_order(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, None, None, None)], "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: [m.content for m in r.messages] for r in gathered_turns(rows).collect()}
    assert got == {1: ["a", "b"], 2: [None]}
