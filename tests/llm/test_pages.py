from rows import prose

from stratum.llm import urls, warc


def test_archive_round_trip_with_magic_in_payloads(spark):
    # made-up payloads that hold whole records, broken ones and separators
    inner = "x\r\n\r\nWARC/1.1\r\nWARC-Record-ID: <urn:page:2>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\nContent-Length: 99999\r\n\r\nz\r\n\r\n"
    payloads = [inner, "", None, inner * 3, "WARC/1.1\r\n\r\n", "\r\n\r\n", "é" * 600, "é" * 600, "y" * 999, "y" * 999, inner + "end"]
    rows = [(k, None if k == 3 else "http://a/\r\nX: é", p, "extra") for k, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string")
    for parts in (1, 4):
        folder = warc.new_folder(spark, "test")
        warc.write_archive(pages.repartition(parts), folder)
        out = {r["id"]: r for r in warc.read_archive(spark, folder).collect()}
        assert len(out) == len(payloads)
        for k, payload in enumerate(payloads):
            record = out[f"<urn:page:{k}>"]
            assert record["type"] == ("revisit" if k == 6 else "response")
            assert bytes(record["payload"]).decode() == ("" if k == 6 else payload or "")
        assert out["<urn:page:6>"]["refers"] == "<urn:page:7>"


def test_rules_and_templates(spark):
    addresses = [
        "http://A.example.NET/en/1?x#y", "https://example.net/de/1", "http://x.example.com/de/9", "http://x.example.com/fr/9", "x://b.org/fr/", "x://b.org/fr",
        "no scheme", None, "", "http://", "http://notnet/a", "http://h?q=://other.net/", "http://h.net", "http://h.net#/a",
    ]
    out = {r.page_id: r for r in urls.judged_urls(spark.createDataFrame(list(enumerate(addresses)), "page_id int, url string")).collect()}
    assert [out[k].rule for k in range(len(addresses))] == ["example.net/en/", "net/", "example.com/de/", None, "org/fr/"] + [None] * 9
    assert (out[0].host, out[0].path) == ("a.example.net", "/en/1") and (out[11].host, out[11].path) == ("h", "")
    assert (out[7].host, out[7].path) == ("", "") == (out[6].host, out[6].path)
    assert {r.verdict for r in out.values()} == {"allow", "block"}


def test_templates_generalise_ids_and_reject_by_purity(spark):
    rows = [(k, f"http://h/{'shop' if k % 2 else 'news'}/{k}") for k in range(100)]
    placed = urls.templates(spark.createDataFrame(rows, "id int, url string").selectExpr("id", "'h' AS host", "substring(url, 9) AS path"))
    assert {r.template for r in placed.collect()} == {"/shop/*", "/news/*"}
    known = [("h", "/shop/*", False)] * 9 + [("h", "/news/*", True)] * 9 + [("h", "/blog/*", None)] * 9
    out = {r.template: r.judged for r in urls.judged_templates(spark.createDataFrame(known, "host string, template string, good boolean")).collect()}
    assert out == {"/shop/*": "block", "/news/*": "allow", "/blog/*": "allow"}


def test_bad_pages_block_their_template_where_no_rule_fits(spark, scratch):
    # made-up documents and pages, half of them spam
    texts = [prose(k, 60) + "." if k % 2 else "spam " * (40 + k) for k in range(200)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")
    html = "<html><head><title>x</title></head><body><nav><a href='/'>Home</a></nav><p>{}</p></body></html>"
    pages = [(k, f"http://h.test/{'news' if k % 2 else 'offers'}/{k}", html.format(texts[k])) for k in range(40)] + [(40, "http://h.test/offers/40", None)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    out = urls.judged_pages(spark, scratch).collect()
    assert {(r.template, r.rule, r.verdict) for r in out} == {("/news/*", None, "allow"), ("/offers/*", None, "block")} and len(out) == 41


def test_page_text(spark):
    html = "<head><title>t</title></head><!-- <p>no</p> --><script>var t='</p>';</script><P class=x>One &amp; <b>two</b></P><br>three &lt;"
    assert spark.createDataFrame([(html,)], "html string").select(urls.page_text("html")).first()[0] == "One & two\n\nthree <"
