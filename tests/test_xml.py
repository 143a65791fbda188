"""Which captured documents are well formed; all documents are made up for the test."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ElementTree

from meterlytics.sources.xml import parse_xml_snapshots, validate_xml_snapshots

BODY = "<sn>M1</sn><paracnt>167</paracnt><datet>1/2/2025 03:04:05</datet><param0>1.5</param0>"
DOCUMENTS = {
    "plain": f"<data>{BODY}</data>",
    "declared": f'﻿<?xml version="1.0"?>\n<!DOCTYPE data>\n<!-- a > b --><data a="x>y" b=\'</data>\'>{BODY}</data>\n<!-- end --> ',
    "inner element named like the root": f"<data>{BODY}<data>1</data></data>",
    "end tag in a comment": f"<data><!-- </data> -->{BODY}</data>",
    "end tag in CDATA": f"<data>{BODY}<note><![CDATA[</data> <x> <!-- ]]></note></data>",
    "CDATA opened in a comment": f"<data><!-- <![CDATA[ -->{BODY}</data>",
    "empty elements": f"<data>{BODY}<param1/><param2></param2></data>",
    "two roots": f"<data>{BODY}</data><data>{BODY}</data>",
    "text after the root": f"<data>{BODY}</data> x",
    "text before the root": f"x <data>{BODY}</data>",
    "CDATA after the root": f"<data>{BODY}</data><![CDATA[ ]]>",
    "second end tag": f"<data>{BODY}</data></data>",
    "cut off": f"<data>{BODY}",
    "crossed": f"<data>{BODY}<a><b></a></b></data>",
    "no markup": "nothing",
    "empty": "",
}


def well_formed(text: str) -> bool:
    try:
        ElementTree.fromstring(text.removeprefix("﻿"))
    except ElementTree.ParseError:
        return False
    return True


def test_well_formed_documents(spark):
    rows = [(name, dt.datetime(2025, 1, 1), text) for name, text in DOCUMENTS.items()]
    payloads = spark.createDataFrame([*rows, ("null", rows[0][1], None)], "meter_id string, ts timestamp, payload string")
    got = {r["meter_id"]: r["reject_reason"] for r in validate_xml_snapshots(payloads).collect()}
    assert got == {name: None if well_formed(text) else "malformed" for name, text in DOCUMENTS.items()} | {"null": "malformed"}
    values = [(r["meter_id"], r["value_text"]) for r in parse_xml_snapshots(payloads).filter("api_no = 0").collect()]
    assert sorted(values) == sorted((name, "1.5") for name, text in DOCUMENTS.items() if well_formed(text))
