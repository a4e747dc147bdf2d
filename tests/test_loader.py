"""File loading: whole files or nothing, checked against stored rows, and a
rerun after an interruption stores every row exactly once."""

import os

from mostrador.sources.files import (
    ManifestEntry,
    Store,
    default_manifest,
    independent_runs,
    load_operational_files,
    read_delimited,
    stored_row_counts,
)

CATEGORIES = "﻿category_id,name\n1,Audio\n2,\"Video, TV\"\n3,\"Dice \"\"hola\"\"\"\n4,\"\"\n5,Tés\n"
EMPLOYEES = "employee_id,name,job_title,hire_date\n1,Eva,,2020-01-31\n2,Juan,Vendedor,2021-02-03\n"


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def entry(folder, table, level, text):
    return ManifestEntry(table, level, write(folder, f"{table}.csv", text))


def report(spark, manifest, store):
    return {r["table"]: (r["status"], r["rows"]) for r in load_operational_files(spark, manifest, store).collect()}


def test_clean_files_load_intact(spark, tmp_out):
    files, store = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "store")
    os.makedirs(files)
    manifest = [entry(files, "categories", 1, CATEGORIES), entry(files, "employees", 1, EMPLOYEES)]
    assert report(spark, manifest, store) == {"categories": ("loaded", 5), "employees": ("loaded", 2)}
    names = {r["category_id"]: r["name"] for r in Store(spark, store).table("categories").collect()}
    assert names == {1: "Audio", 2: "Video, TV", 3: 'Dice "hola"', 4: "", 5: "Tés"}
    titles = {r["employee_id"]: r["job_title"] for r in Store(spark, store).table("employees").collect()}
    assert titles[1] is None


def test_bad_files_are_rejected_whole(spark, tmp_out):
    files, store = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "store")
    os.makedirs(files)
    good = entry(files, "categories", 1, "category_id,name\n1,Audio\n")
    cases = {
        "products": "product_id,name,price,stock,category_id,supplier_id\n1,P,123456789.00,1,1,\n",
        "sales_orders": "order_id,order_date,customer_id,employee_id,status\n1,2024-13-01,,,Pendiente\n",
        "employees": "employee_id,name,job_title,hire_date\n1,Eva\n",
        "customers": "customer_id,name,email,phone,address\n1,Ana,,123456789012345678901,\n",
        "suppliers": "supplier_id,name,contact,phone,email\n1,,,,\n",
    }
    manifest = [good] + [entry(files, t, 2, text) for t, text in cases.items()]
    got = report(spark, manifest, store)
    assert got["categories"] == ("loaded", 1)
    for table in cases:
        assert got[table] == ("rejected", 0), table
        assert Store(spark, store).table(table).count() == 0


def test_keys_and_references_checked_against_store(spark, tmp_out):
    files, store = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "store")
    os.makedirs(files)
    cats = entry(files, "categories", 1, "category_id,name\n1,Audio\n")
    assert report(spark, [cats], store)["categories"] == ("loaded", 1)
    again = ManifestEntry("categories", 1, write(files, "categories_again.csv", "category_id,name\n1,Otra\n"))
    products = entry(
        files, "products", 2,
        "product_id,name,price,stock,category_id,supplier_id\n1,P,1.005,,1,\n2,Q,2.00,,,\n",
    )
    orphan = ManifestEntry(
        "products", 2,
        write(files, "products_orphan.csv", "product_id,name,price,stock,category_id,supplier_id\n3,R,1.00,,7,\n"),
    )
    got = load_operational_files(spark, [again, products, orphan], store).collect()
    assert [(r["table"], r["status"], r["rows"]) for r in got] == [
        ("categories", "rejected", 0),
        ("products", "loaded", 2),
        ("products", "rejected", 0),
    ]
    prices = {r["product_id"]: str(r["price"]) for r in Store(spark, store).table("products").collect()}
    assert prices == {1: "1.01", 2: "2.00"}


def test_missing_file_is_skipped_and_later_files_load(spark, tmp_out):
    files, store = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "store")
    os.makedirs(files)
    manifest = [
        ManifestEntry("customers", 1, os.path.join(files, "customers.csv")),
        entry(files, "employees", 1, EMPLOYEES),
    ]
    assert report(spark, manifest, store) == {"customers": ("skipped", 0), "employees": ("loaded", 2)}


def test_rerun_after_interruption_stores_rows_once(spark, tmp_out):
    files, store = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "store")
    os.makedirs(files)
    manifest = [entry(files, "categories", 1, CATEGORIES), entry(files, "employees", 1, EMPLOYEES)]
    load_operational_files(spark, manifest[:1], store)
    # A write of the next file that was cut off before its commit record.
    spark.createDataFrame([(9, "Parcial", None, None)], "employee_id bigint, name string, job_title string, hire_date date") \
        .write.parquet(os.path.join(store, "employees", "load=cut-off"))
    load_operational_files(spark, manifest, store)
    load_operational_files(spark, manifest, store)
    counts = {r["table"]: r["rows"] for r in stored_row_counts(spark, store, ["categories", "employees"]).collect()}
    assert counts == {"categories": 5, "employees": 2}


def test_quoted_line_breaks_are_kept(spark, tmp_out):
    files, store = os.path.join(tmp_out, "in"), os.path.join(tmp_out, "store")
    os.makedirs(files)
    manifest = [entry(files, "categories", 1, 'category_id,name\n1,"Audio\ny video"\n2,Redes\n')]
    assert report(spark, manifest, store) == {"categories": ("loaded", 2)}
    names = {r["category_id"]: r["name"] for r in Store(spark, store).table("categories").collect()}
    assert names == {1: "Audio\ny video", 2: "Redes"}


def test_files_load_together_unless_their_tables_refer_to_each_other():
    runs = [[e.table for e in run] for run in independent_runs(default_manifest("files"))]
    assert [len(run) for run in runs] == [4, 3, 4, 1]
    twice = [ManifestEntry("categories", 1, "a.csv"), ManifestEntry("categories", 1, "b.csv"), ManifestEntry("products", 1, "c.csv")]
    assert independent_runs(twice) == [[entry] for entry in twice]


# Made up for the test: breaks, quotes and separators in every place that a field allows.
UNTIDY_ADDRESSES = [
    '"Calle 5,\nMadrid"', '"Av. ""Sol"",\n\n2"', '"\n"', '""', "", '5" de ancho', '"dos\r\nfilas"', '"fin"""', '"""\n"""', "plano",
    '"a,\n""b"",\n,c"', '"x"y', '"largo\n' + "línea\n" * 40 + '"',
]


def test_files_with_line_breaks_in_fields_are_read_in_parts(spark, tmp_out):
    header = 'customer_id,name,email,phone,"address\nand city"\n'
    rows = [f"{i},Ana {i},,{i},{UNTIDY_ADDRESSES[i * i % 13 if i % 2 else i % 13]}\n" for i in range(300)]
    os.makedirs(f"{tmp_out}/customers.csv")
    write(f"{tmp_out}/customers.csv", "a.csv", header + "".join(rows[:200]))
    write(f"{tmp_out}/customers.csv", "b.csv", header + "".join(rows[200:])[:-1])
    columns = "customer_id string, name string, email string, phone string, address string"
    whole = spark.read.csv(f"{tmp_out}/customers.csv", columns, header=True, multiLine=True, escape='"', nullValue="\0", emptyValue="")
    expected = sorted(map(tuple, whole.collect()), key=str)
    assert len(expected) == 300
    settings, size = spark._jsc.hadoopConfiguration(), "mapreduce.input.fileinputformat.split.maxsize"
    try:
        for part in (61, 200, 1999):
            settings.set(size, str(part))
            read = read_delimited(spark, f"{tmp_out}/customers.csv", "customers", multiline=True)
            assert read.rdd.getNumPartitions() > 5
            assert read.where("_corrupt_record IS NOT NULL").isEmpty()
            assert sorted(map(tuple, read.drop("_corrupt_record").collect()), key=str) == expected
    finally:
        settings.unset(size)


def test_lines_that_end_in_a_carriage_return_alone(spark, tmp_out):
    path = os.path.join(tmp_out, "categories.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write('category_id,name\r1,"Audio\ry video"\r2,Redes\r')
    read = read_delimited(spark, path, "categories", multiline=True)
    assert [r["category_id"] for r in read.collect()] == ["1", "2"]
