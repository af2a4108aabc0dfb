"""Store-page text helpers on odd inputs (all page snippets are made up)."""

from __future__ import annotations

import ast

from pyspark.sql import functions as F

from questlog.functions import text as X
from questlog.functions.labels import list_from_text, list_to_json, python_list_text


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first()["r"]


def test_entities_decode_once(spark):
    assert one(spark, X.decode_entities, "a &amp;lt; b &#233; &#xE9; &quot;q&quot; &#39;") == "a &lt; b é é \"q\" '"


def test_strip_matches_python_whitespace(spark):
    text = " \t x y  \n"
    assert one(spark, X.py_strip, text) == text.strip()


def test_tag_selector_is_exact(spark):
    page = ("<a class='app_tag'>Single</a><a class=\"app_tag extra\">No</a><abbr class=\"app_tag\">No</abbr>"
            "<A CLASS=\"app_tag\"> Upper </A><a data-class=\"app_tag\">No</a><a href=\"x\" class=\"app_tag\"></a>")
    assert one(spark, X.tags, page) == ["Single", "Upper", ""]


def test_description_first_div_only(spark):
    page = ('<div class="game_description_snippet_x">no</div>'
            '<div id="d" class="game_description_snippet">\r\n First\r\n line </div>'
            '<div class="game_description_snippet">second</div>')
    assert one(spark, X.description, page) == "First line"


def test_title_tokens(spark):
    assert sorted(one(spark, lambda c: X.tokens(X.clean_title(c)), "Star  Forge™ II star")) == ["forge", "ii", "star"]


def test_tags_on_unusual_markup(spark):
    page = ('<!-- <a class="app_tag">Comment</a> --><script>var x = \'<a class="app_tag">Script</a>\';</script>'
            '<a title="a > b" class="app_tag">Quoted &gt;</a><a class="app_tag" title="<!--">Open</a>'
            '<a class="app_tag"><b>icon</b> After</a><a class="app_tag"><img src="x">Image</a>'
            '<a class="app_tag"><i>only a child</i></a><a class="app_tag"><b>unclosed</a><b>x</b> no'
            '<a title=\'class="app_tag"\'>No</a><!-- never closed <a class="app_tag">No</a>')
    assert one(spark, lambda c: X.tags(X.visible_markup(c)), page) == [
        "Quoted >", "Open", "After", "Image", "", ""]


def test_text_behind_nested_children(spark):
    page = ('<a class="app_tag"><b><b>x</b></b> Tag</a><a class="app_tag"><i><b>x</b><br></i><B>y</b>Two<b>z</b></a>'
            '<div class="game_description_snippet"><div><div>no</div>no</div> Yes </div>'
            '<div class="game_description_snippet"><p>only a child</p></div> no'
            '<span class="nonresponsive_hidden responsive_reviewdesc"><span class="nonresponsive_hidden responsive_reviewdesc">'
            '- 70% of 8</span><span>x</span>- 80% of 1,200</span>')
    assert one(spark, X.tags, page) == ["Tag", "Two"]
    assert one(spark, X.description, page) == "Yes"
    assert one(spark, X.review_numbers, page) == [["80", "1200"], ["70", "8"]]


def test_long_pages_are_read(spark):
    page = '<div a="b" c=d>' * 20_000 + "<!--" + "x" * 500_000 + '--><a class="app_tag">' + "<b>y</b>" * 500 + "Tag</a>"
    assert one(spark, lambda c: X.tags(X.visible_markup(c)), page) == ["Tag"]


def test_list_text_round_trip(spark):
    lists = [["a", "b"], [], ["back\\slash", "it's", 'say "hi"', "both ' and \""], ["new\nline\ttab\r", "\\x41", "\\'"],
             ["['a']", "a, b", "é ☃", "]", ""]]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, x array<string>")
    rows = df.select("i", python_list_text(F.col("x")).alias("t")).select("i", "t", list_from_text(F.col("t")).alias("x"))
    got = {r["i"]: r for r in rows.collect()}
    for i, items in enumerate(lists):
        assert ast.literal_eval(got[i]["t"]) == items
        assert got[i]["x"] == items
    assert one(spark, lambda c: list_from_text(list_to_json(F.array(c))), "both ' and \"\\") == ["both ' and \"\\"]


def test_list_text_that_is_no_list(spark):
    for text in ("['a'] junk", "['a']]", "['a'], ['b']", "None", "", "['a'", "junk ['a']"):
        assert one(spark, list_from_text, text) == []
    assert one(spark, list_from_text, """["Beat 'em up"]""") == ["Beat 'em up"]
