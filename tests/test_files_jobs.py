"""Compaction, schema drift, line endings, documents, conversions and the quarantine load,
on files the tests write."""

import math
import os

from haulage.operators import convert
from haulage.operators.compaction import compact_parquet_folders
from haulage.operators.line_endings import normalize_line_endings
from haulage.operators.quarantine import load_with_quarantine
from haulage.sources.files import read_csv, read_custom, read_json, read_text
from tests.fixtures import write_lines


def test_compaction_keeps_rows_and_limits_files(spark, workdir):
    files = []
    for folder in ("b/f1", "b/f2/deep"):
        for i in range(6):
            path = f"{workdir}/src/{folder}/part-{i}.parquet"
            spark.range(i * 50, i * 50 + 50).selectExpr("id", "cast(id as string) s") \
                .coalesce(1).write.parquet(path + ".d")
            inner = [f for f in os.listdir(path + ".d") if f.endswith(".parquet")][0]
            os.replace(f"{path}.d/{inner}", path)
            files.append(path)
    sizes = {}
    for f in files:
        folder = os.path.dirname(f)[len(workdir) + 5:]
        sizes[folder] = sizes.get(folder, 0) + os.path.getsize(f)
    target = 2000
    out = compact_parquet_folders(spark, files, f"{workdir}/src", f"{workdir}/out", target)
    assert sorted((r.folder, r.id) for r in out.collect()) == sorted(
        [(f, i) for f in ("b/f1", "b/f2/deep") for i in range(300)])
    keys = {r.folder: r.k for r in spark.read.parquet(f"{workdir}/out")
            .selectExpr("folder", "folder_key as k").distinct().collect()}
    for folder, size in sizes.items():
        d = f"{workdir}/out/folder_key={keys[folder]}"
        n = len([f for f in os.listdir(d) if f.endswith(".parquet")])
        assert 1 <= n <= math.ceil(size / target)


def test_line_endings_become_lf(spark, workdir):
    a = write_lines(f"{workdir}/src/x/a.txt", ["one", "", "three "], eol="\r\n")
    b = write_lines(f"{workdir}/src/b.txt", ["solo"], eol="\r", final_eol=False)
    c = write_lines(f"{workdir}/src/empty.txt", [])
    report = normalize_line_endings(spark, [a, b, c], f"{workdir}/src", f"{workdir}/dst")
    got = {r.path: (r.lines, r.bytes, r.has_cr) for r in report.collect()}
    assert got == {"x/a.txt": (3, 12, False), "b.txt": (1, 5, False), "empty.txt": (0, 0, False)}
    assert open(f"{workdir}/dst/x/a.txt", "rb").read() == b"one\n\nthree \n"


def test_csv_conversion_types_values(spark, workdir):
    write_lines(f"{workdir}/c/a.csv", [
        "id,cat,name,author,series_t,sequence_i,genre_s,inStock,price,pages_i",
        'x1,print,"Name, with comma",Au,,007, g ,TRUE, 12.50 ,0010',
        'x2,print,"multi',
        'line",Au,,x,g,maybe,abc,1.5',
        "x3,short"])
    typed = convert.catalog_from_csv_fields(
        read_csv(spark, f"{workdir}/c", schema=", ".join(f"_c{i} string" for i in range(10))))
    got = {r.id: r for r in typed.collect()}
    assert set(got) == {"x1", "x2", "x3"}
    assert (got["x1"].name, got["x1"].sequence_i, got["x1"].genre_s, got["x1"].in_stock,
            got["x1"].price, got["x1"].pages_i) == ("Name, with comma", 7, " g ", True, 12.5, 10)
    assert (got["x2"].name, got["x2"].sequence_i, got["x2"].in_stock, got["x2"].price,
            got["x2"].pages_i) == ("multi\nline", None, None, None, None)
    assert got["x3"].cat == "short" and got["x3"].price is None


def test_json_conversion_types_values(spark):
    lines = spark.createDataFrame([
        ('{"id": "a", "price": 12.5, "pages_i": 10, "inStock": true}',),
        ("{'id': 'b', 'price': '7.25', 'pages_i': '10', 'inStock': 'true'}",),
        ('{"id": "c", "price": "cheap", "pages_i": 1.5,}',),
        ('{"id": "d", "price": "1e3", "tags": ["x"]}',),
        ("   ",)], "value string")
    got = {r.id: (r.price, r.pages_i, r.in_stock, r.tags)
           for r in convert.catalog_from_json_lines(lines).collect()}
    assert got == {"a": (12.5, 10, True, None), "b": (7.25, None, None, None),
                   "d": (None, None, None, ["x"])}


def test_numbered_tokens(spark, workdir):
    write_lines(f"{workdir}/t/noext", ["12,abc", "007,a,b", "x,y", "nocomma", "", ",z"])
    got = sorted(((r.n, r.token) for r in convert.numbered_tokens(read_custom(spark, f"{workdir}/t"))
                  .collect()), key=repr)
    assert got == sorted([(12, "abc"), (7, "a,b"), (None, "y"), (None, None), (None, "z")], key=repr)


def test_quarantine_keeps_bad_lines_with_their_file(spark, workdir):
    f = write_lines(f"{workdir}/q/a.json", ['{"id": "1"}', "", '{"id": "2",}', "{'id': '3'}", "oops"])
    clean, bad = load_with_quarantine(spark, [f], "id string", f"{workdir}/clean", f"{workdir}/bad")
    assert sorted(r.id for r in clean.collect()) == ["1", "3"]
    assert sorted(r.line for r in bad.collect()) == sorted(['{"id": "2",}', "oops"])
    assert all(r.path.endswith("/q/a.json") for r in bad.collect())


def test_text_scan_line_ends(spark, workdir):
    write_lines(f"{workdir}/e/a.txt", ["a", "", "b"], eol="\r\n", final_eol=False)
    write_lines(f"{workdir}/e/b.txt", ["c", "d"], eol="\r")
    assert sorted(r.value for r in read_text(spark, f"{workdir}/e").collect()) == \
        ["", "a", "b", "c", "d"]


def test_documents_have_the_schema_that_spark_infers(spark, workdir):
    # Made-up documents: objects, arrays and a damaged one, with line ends inside.
    texts = ['{"a": 1,\n "u": [{"x": "ü"}]}', '[{"a": 2.5},\n {"b": "c"}]', '{"a":\n 3']
    for i in range(60):
        os.makedirs(f"{workdir}/d", exist_ok=True)
        with open(f"{workdir}/d/{i}.json", "w", encoding="utf-8") as f:
            f.write(texts[i % 3])
    docs = read_json(spark, f"{workdir}/d", multiline=True)
    plain = spark.read.options(multiLine="true").json(f"{workdir}/d")
    assert docs.schema == plain.schema
    assert sorted(map(str, docs.collect())) == sorted(map(str, plain.collect()))


def test_documents_that_all_fail_keep_their_whole_text(spark, workdir):
    os.makedirs(f"{workdir}/d")
    with open(f"{workdir}/d/1.json", "w") as f:
        f.write('{"a":\n 3')  # damaged for the test
    assert [r[0] for r in read_json(spark, f"{workdir}/d", multiline=True).collect()] == ['{"a":\n 3']
