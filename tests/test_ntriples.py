"""N-Triples parsing and printing."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeweave.sources import ntriples as nt

LINES = [
    # (line, expected (subject, predicate, object, kind, datatype, lang) or None)
    ("<http://a/s> <http://a/p> <http://a/o> .", ("http://a/s", "http://a/p", "http://a/o", "iri", None, None)),
    ('<http://a/s> <http://a/p> "plain" .', ("http://a/s", "http://a/p", "plain", "literal", None, None)),
    ('<http://a/s> <http://a/p> "Bar"@en-GB .', ("http://a/s", "http://a/p", "Bar", "literal", None, "en-GB")),
    (
        '<http://a/s> <http://a/p> "4.5"^^<http://www.w3.org/2001/XMLSchema#double> .',
        ("http://a/s", "http://a/p", "4.5", "literal", "http://www.w3.org/2001/XMLSchema#double", None),
    ),
    ('_:b1 <http://a/p> _:b2 .', ("_:b1", "http://a/p", "_:b2", "bnode", None, None)),
    ('  <http://a/s>   <http://a/p>   "x"   .   # trailing comment', ("http://a/s", "http://a/p", "x", "literal", None, None)),
    ('<http://a/s> <http://a/p> "say \\"hi\\"\\nnext\\ttab\\\\" .', ("http://a/s", "http://a/p", 'say "hi"\nnext\ttab\\', "literal", None, None)),
    ('<http://a/s> <http://a/p> "caf\\u00E9 \\U0001F600 it\\\'s" .', ("http://a/s", "http://a/p", "café \U0001F600 it's", "literal", None, None)),
    ('<http://a/s> <http://a/p> "Café Zürich" .', ("http://a/s", "http://a/p", "Café Zürich", "literal", None, None)),
    ('<http://a/s> <http://a/p> "" .', ("http://a/s", "http://a/p", "", "literal", None, None)),
    # Invalid: cut short, unterminated, no final dot, bad escape, junk.
    ('<http://a/s> <http://a/p> "Unfinished', None),
    ("<http://a/s> <http://a", None),
    ('<http://a/s> <http://a/p> "x"', None),
    ('<http://a/s> <http://a/p> "bad \\x escape" .', None),
    ("crc 1234abcd", None),
    ("\x01\x02\x7fchecksum", None),
    ('"lit" <http://a/p> <http://a/o> .', None),
    ("", None),
    ("   ", None),
    ("# a comment", None),
]


def test_parse_lines(spark):
    rows = [(f"f.nt", i, line) for i, (line, _) in enumerate(LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: tuple(r[c] for c in nt.TRIPLE_COLUMNS) for r in nt.parse_lines(df).collect()}
    for i, (line, want) in enumerate(LINES):
        assert got.get(i) == want, line


def test_classify_lines(spark):
    rows = [("f.nt", i, line) for i, (line, _) in enumerate(LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    status = {r.line_no: r.status for r in nt.classify_lines(df).collect()}
    assert status[0] == "valid"
    assert status[10] == "invalid"
    assert [status[i] for i in (17, 18, 19)] == ["skipped"] * 3


def test_strict_mode_fails_on_malformed_line(spark):
    df = spark.createDataFrame([("f", 1, "<http://a/s> <http://a")], "file_name string, line_no long, line string")
    with pytest.raises(Exception):
        nt.parse_lines(df, strict=True).collect()


def test_marker_and_checksum_files_are_skipped(spark):
    rows = [
        ("d/_SUCCESS", 1, "<http://a/s> <http://a/p> <http://a/o> ."),
        ("d/.graph.nt.crc", 1, "<http://a/s> <http://a/p> <http://a/o> ."),
        ("d/x.CRC", 1, "<http://a/s> <http://a/p> <http://a/o> ."),
        ("d/part-1.nt", 1, "_:b <http://a/p> <http://a/o> ."),
        ("d/part-2.nt", 1, "_:b <http://a/p> <http://a/o> ."),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = nt.scan_directory(df).collect()
    assert len(got) == 2
    assert len({r.subject for r in got}) == 2  # blank nodes are local to their file


literal_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=25, deadline=None)
@given(values=st.lists(literal_text, min_size=1, max_size=8))
def test_write_then_read_keeps_literals(spark, tmp_path_factory, values):
    rows = [("http://a/s", "http://a/p", v, "literal", None, "en" if i % 2 else None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in nt.TRIPLE_COLUMNS))
    path = str(tmp_path_factory.mktemp("nt") / "out")
    nt.write_ntriples(df, path)
    back = sorted((tuple(r) for r in nt.read_ntriples(spark, path).collect()), key=repr)
    assert back == sorted((tuple(r) for r in df.collect()), key=repr)


def test_keep_datatypes_false_drops_only_datatypes(spark, tmp_path):
    df = spark.createDataFrame(
        [("http://a/s", "http://a/p", "1", "literal", "http://www.w3.org/2001/XMLSchema#integer", None)],
        ", ".join(f"{c} string" for c in nt.TRIPLE_COLUMNS),
    )
    path = str(tmp_path / "out")
    nt.write_ntriples(df, path, keep_datatypes=False)
    back = nt.read_ntriples(spark, path).collect()
    assert [tuple(r) for r in back] == [("http://a/s", "http://a/p", "1", "literal", None, None)]


def test_one_regex_match_per_line(spark):
    df = spark.createDataFrame([("f", 1, "<http://a/s> <http://a/p> <http://a/o> .")], "file_name string, line_no long, line string")
    plan = nt.parse_lines(df)._jdf.queryExecution().optimizedPlan().toString()
    # The statement pattern runs on the raw line once; the other matches are
    # the escape decoding inside literals.
    assert plan.count("regexp_replace(line#") == 1
    assert "PythonUDF" not in plan


def test_directory_of_text_files(spark, tmp_path):
    folder = tmp_path / "graph"
    folder.mkdir()
    triple = "<http://a/s> <http://a/p> <http://a/o> .\n"
    (folder / "part-1.nt").write_text(triple + "_:b <http://a/p> \"x\" .\n")
    (folder / "part-2.nt").write_text("_:b <http://a/p> \"x\" .\n# comment\n<http://a/s> <http://a\n")
    # Marker and checksum files, some of which Spark itself does not hide.
    (folder / "_SUCCESS").write_text("")
    (folder / ".part-1.nt.crc").write_text("crc")
    (folder / "b.crc").write_text(triple)
    (folder / "xSUCCESS.nt").write_text(triple)
    got = nt.scan_directory(nt.read_text_lines(spark, str(folder))).collect()
    assert len(got) == 3
    assert sorted(r.object_kind for r in got) == ["iri", "literal", "literal"]
    assert len({r.subject for r in got if r.object_kind == "literal"}) == 2


def test_escaped_backslashes_and_line_ends(spark, tmp_path):
    """Texts that look like escapes survive a round trip; unusual line ends
    neither change a value nor spoil a comment."""
    from placeweave.sources import ntriples as nt

    texts = ["x\\U0001F600", "\\\\u0041", "\\'", "tab\there \\t", " \U0001F600\\"]
    rows = [("s", "p", t, "literal", None, None) for t in texts]
    schema = "subject string, predicate string, object string, object_kind string, datatype string, lang string"
    nt.write_ntriples(spark.createDataFrame(rows, schema), str(tmp_path / "nt"))
    assert sorted(r.object for r in nt.read_ntriples(spark, str(tmp_path / "nt")).collect()) == sorted(texts)

    lines = ['<s> <p> "\\U0001F600\\\\U0001F600" .', '<s> <p> "b" . # one\u2028two', '<s> <p> "c" .\r', '<s> <p> "d" .\u0085']
    parsed = nt.parse_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert sorted(r.object for r in parsed.collect()) == sorted(["\U0001F600\\U0001F600", "b", "c"])


def test_staging_clean_input_and_long_predicates(spark, tmp_path):
    from placeweave.plans import graphs
    from placeweave.sources import ntriples as nt

    long_one = "http://a.example/" + "p" * 300
    for name in nt.GRAPH_TABLES:
        rows = [("f.nt", 1, f'<http://a.example/s> <{long_one}> "1" .'), ("f.nt", 2, '<http://a.example/s> <http://a.example/q> "2" .')]
        spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(str(tmp_path / f"{name}.parquet"))
    staged, quarantine = graphs.stage_triples_to(spark, str(tmp_path), str(tmp_path / "out"))
    assert graphs.read_quarantine(spark, quarantine).count() == 0
    assert graphs.read_staged(spark, staged).count() == 10
    assert {r.predicate for r in graphs.read_staged(spark, staged, [long_one]).collect()} == {long_one}
