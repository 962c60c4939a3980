"""Generate small edge-case tables with nulls, duplicates, ties, unusual whitespace, malformed files and key skew.

All text, names and URLs are synthetic, and the malformed values are intentional.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from docketry.schema import FIELDS, LIST_JSON_KEYS, PREVIEW_COLUMNS, headers
from tests import brute_force
from tests.support import write_rows

# Just before daylight saving time starts in the tests' time zone.
START = datetime(2026, 3, 8, 1, 50)

NULL_LIKE_VALUES = [
    None,
    "",
    " ",
    "\N{IDEOGRAPHIC SPACE}",
    "nan",
    " nan ",
    "None",
    " None",
    "NaT",
    "NaN",
    "N/A",
    "#N/A",
    "null",
]
CASE_NUMBERS = [
    f"{left}2024{right}测01民初{n}号"
    for n in range(14)
    for left, right in ("（）", "()")
]
COURTS = [
    "青海省海南州中级人民法院",
    "海南省甲县人民法院",
    "乙市甲县法院",
    "𠮷区人民法院",
    "北京市乙区法院",
    "外地法院",
]
CAUSES = [
    "借款纠纷",
    "租赁纠纷",
    "a",
    "B",
    "𠮷纠纷",
    "～纠纷",
    "展开查看详情",
    '带"引号",逗号',
    "两\n行",
    *"子丑寅卯辰",
]
PROVINCE_LOOKUP_ROWS = [
    (5, "乙市甲县", "北京"),
    (3, "甲县", "青海"),
    (4, "甲县", "海南"),
    (9, "𠮷区", "海南"),
]
OUTCOMES = ["原告胜诉", "部分胜诉", "败诉", "无法判断", "胜"]
NUMBERS = (
    "0 -0 0.00 0.5 0.50 1.00 2.67 12. .5 +5 -800 1e5 9999.99 10000 50000 500,000 0,75"
)
INVALID_NUMBERS = "1e999 inf 12d 1_0 0x10 3万 １２"

BODY_FRAGMENTS = [
    *"诉讼请求 诉请 要求被告 请求判令 请求法院 判决如下 判令 支持原告 支持.*诉讼请求 驳回原告 给付".split(),
    *"全部诉讼请求 驳回诉讼请求 全部 全额支持 部分予以支持 部分诉请 驳回".split(),
    *"被告 被告 缺席 未到庭 到庭 未缺席 缺席判决".split(),
    *"原告 原告 律师 公民代理 无诉讼代理人 公告送达".split(),
    *"岚契电子签 岚契电子签 岚契电子签 有效 无效 认可 不认可 不服 不服".split(),
    *"9,066元 ，元 0元 0.00元 ,.5元 12.元 7．5元 １２，３００元 1.2.3元 2万元 1.15万元".split(),
    *"535元 200元 1元 8元 3元 0 1 , . 元".split(),
    *"立案日期：2025-01-31 立案日期:2023-02-29 立案日期：0000-01-01".split(),
    *"裁判日期：2024-02-29 判决日期： 2025-03-01 (附 100%".split(),
    *[
        "。",
        "；",
        "\n",
        "\n",
        "\r",
        "\N{LINE SEPARATOR}",
        " ",
        "\xa0",
        "\N{IDEOGRAPHIC SPACE}",
        "（２０２４）",
        "号",
    ],
    *["😀" * 14, "甲" * 18, "𠮷" * 28, "乙" * 48, "丙" * 73, "丁" * 190, "戊" * 590],
]

HTML_FRAGMENTS = [
    *"<div> </div> </div> <p> </P> <span> </span> <a> </a> <b> </b> <br> <hr/> </br> <body> </body> </h4>".split(),
    *"<td> </td> <tr> </tr> <td>案由</td> <td><b>案&nbsp;由</b></td> <th>：</th> <td>借款纠纷</td> <title>".split(),
    *[
        '<div class="a PDF_box">',
        "<DIV CLASS=PDF_box2>",
        "<div id='content'>",
        '<p id="Content">',
        "<i ID=ahdiv>",
    ],
    *[
        '<div id="aydiv">',
        '<b class="PDF_title">',
        '<H4 class="clearfix2">',
        "<span>审理法院：</span>",
    ],
    *[
        '<h4 class="clearfix"><span>审理<b>法院</b></span>',
        "<a href='#'>海南省甲县人民法院</a>",
        '<img alt="a>b">',
    ],
    *[
        "<!-- <p>全额支持 -->",
        "<script>if (a<b) x='</div>'</script>",
        "<style>p>b{}</STYLE>",
        "<!DOCTYPE html>",
    ],
    *[
        "<div/>",
        "<td />",
        "<body/>",
        '<div class="PDF_box"/>',
        '<span id="ahdiv"/>',
        '<script src="x"/>',
    ],
    *[
        "<a href=/x/>",
        "&amp;lt;",
        "&#38468;",
        "&nbsp;",
        " a < b ",
        "\r\n",
        "nan",
        " None",
        "（2024）测01民初7号",
    ],
]

LINKS = [
    *"../view/i.html?docId=a+b ../view/i.html?docId=%E6%96%87%zz% ./v.html?x=1&docId=&docId=c#top v/1.html".split(),
    *"?docId=d ? #docId=e //mirror.example/a/../b //mirror.example".split(),
    *"/a/./b/.. ../../../../../x/./y/../z . .. a//b// a//../b /a//b".split(),
    *"httpdocs/1.html HTTP://Host/a/../b javascript:void(0) x?docid=f x?mydocId=g&docId=h=i x?next=../a ...".split(),
    *[
        " ../view/i.html?docId=a+b\N{IDEOGRAPHIC SPACE}",
        "𠮷/../文?docId=😀",
        "",
        " ",
        None,
    ],
]


class _EdgeCaseGenerator(random.Random):
    def text(self, fragments: list[str], max_fragments: int) -> str:
        return "".join(self.choices(fragments, k=self.randint(0, max_fragments)))

    def cell(self, values: list[str]) -> str | None:
        if self.random() < 0.15:
            return self.choice(NULL_LIKE_VALUES)
        padding = (
            self.choice([" ", "\t", "\n", "\xa0", "\N{IDEOGRAPHIC SPACE}"])
            if self.random() < 0.1
            else ""
        )
        return self.choice(values) + padding

    def key(self, n_keys: int) -> int:
        """Return a skewed random key, with about a third of draws assigned to key 0."""
        return 0 if self.random() < 1 / 3 else self.randrange(n_keys)

    def time(self, n_steps: int, step_seconds: int) -> datetime:
        return START + timedelta(
            seconds=step_seconds * self.randrange(n_steps),
            microseconds=self.choice([0, 0, 0, 1]),
        )

    def day(self) -> date | None:
        return self.choice(
            [
                None,
                date(1999, 12, 31),
                date(2000, 1, 1),
                date(2024, 5, 5),
                date(2026, 3, 28),
            ]
        )

    def delivered(self, rows: list[dict], *keys: str) -> list[dict]:
        """Simulate at-least-once delivery: keep one row per key, add exact duplicates and shuffle."""
        rows = list({tuple(row[name] for name in keys): row for row in rows}.values())
        rows += self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def kinds(self) -> dict:
        return {
            "case_type": self.choice([None, "执行案件", *["民事案件"] * 6]),
            "doc_type": self.choice([None, "判决书 ", *["判决书"] * 6]),
        }

    def crawl(self, crawl_id: int) -> dict:
        return self.kinds() | {
            "crawl_id": crawl_id,
            "started_at": START,
            "keyword": self.choice(
                [None, "", "电子签", ".", "(附", "100%", "😀😀", "?😀", " ", "没有"]
            ),
            "simple_search": self.choice([None, True, False]),
            "date_start": self.day(),
            "date_end": self.day(),
            "max_pages": self.choice([None, -1, 0, 2, 30]) if crawl_id else 99,
        }

    def listing_row(self) -> dict:
        dates = [
            "2024-02-30",
            "裁判 2023-01-15 2020-01-01",
            "2023-12-31",
            "2024-01-01",
            "２０２４-01-01",
            "0000-01-01",
        ]
        cells = [
            *CASE_NUMBERS[:9],
            *COURTS,
            *dates * 2,
            "（2020）",
            "第3号",
            "号",
            "法院" + "𠮷" * 117,
            "法院" + "甲" * 118,
        ]
        serial = self.randrange(60)
        return {
            "crawl_id": self.key(34),
            "page_no": self.randint(1, 30),
            "pos": self.randint(1, 12),
            "cells": self.choice(
                [None, [], *[[self.cell(cells) for _ in range(self.randint(1, 3))]] * 6]
            ),
            "link_text": self.choice(
                [None, " ", "标题", "甲\n乙号", f"（2021）链{serial}号"]
            ),
            "href": self.choice(
                [
                    *LINKS,
                    *[None, " "] * 5,
                    *[f"/v?docId={serial + self.randrange(2)}"] * 40,
                ]
            ),
            "scraped_at": self.time(5, 60),
        }

    def list_file(self, n_entries: int) -> str:
        def make_entry():
            case_no = self.choice(
                [
                    *CASE_NUMBERS[:6],
                    " 测/1:*?号\t2 ",
                    "𠮷" * 181,
                    7,
                    *[None, "", " "] * 4,
                ]
            )
            fields = dict(
                zip(
                    LIST_JSON_KEYS.values(),
                    [case_no, "法院", 20240101, '标,"{题}"\t', self.choice(LINKS)],
                )
            )
            return {"备注": {"链接": "inner"}} | dict(
                self.sample(list(fields.items()), self.choice([4, 5, 5]))
            )

        edge_cases = [None, 7, True, "{}", '{"链接": "x"}', [], [{"链接": "x"}], {}]
        elements = [
            make_entry() if self.random() < 0.85 else self.choice(edge_cases)
            for _ in range(n_entries)
        ]
        return json.dumps(
            elements, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )

    def page(self) -> str:
        return "".join(
            self.choice(self.choice([HTML_FRAGMENTS] * 2 + [BODY_FRAGMENTS[:-2]]))
            for _ in range(self.randint(0, 70))
        )

    def page_bytes(self) -> bytes | None:
        page = self.page().encode()
        noise_bytes = self.choice(
            [b"\xe4\xb8", b"\x80\x80", b"\xed\xa0\x80", b"\xef\xbb\xbf"]
        )
        return self.choice(
            [
                None,
                b"",
                b"x" * 500,
                b"x" * 501,
                noise_bytes + page + noise_bytes,
                *[page] * 8,
            ]
        )

    def response_html(self) -> str | None:
        return self.choice(
            [
                None,
                None,
                "",
                "😀" * 499,
                "😀" * 499,
                "x" * 500,
                "x" * 501,
                self.page().ljust(500, "\n"),
            ]
        )

    def decision(self, doc_id: int) -> dict:
        body = self.text(BODY_FRAGMENTS + CASE_NUMBERS[::3], 40)
        case_no, appealed_case_no = (
            self.choice([f"（2022）链{self.randrange(150)}号", "(2022)链0号"])
            for _ in range(2)
        )
        return self.kinds() | {
            "doc_id": doc_id,
            "court": self.cell(COURTS),
            "cause": self.cell(CAUSES[:3]),
            "judge_date": self.day(),
            "published_at": self.time(9, 3600),
            "body": self.choice(
                [
                    None,
                    "",
                    "双方和解结案😀准予撤回",
                    *[body] * 5,
                    *[f"{case_no}不服{appealed_case_no}{body}"] * 3,
                ]
            ),
        }

    def case_cells(self) -> dict:
        numbers = NUMBERS.split() + INVALID_NUMBERS.split()
        flags = ["是", "否", "无法判断", "Y"]
        values = {
            "case_no": CASE_NUMBERS,
            "cause": CAUSES,
            "outcome": OUTCOMES,
            "court": COURTS,
            "province": ["海南", "北京", "火星", "", ""],
            "trial_days": [
                "0",
                "007",
                "30",
                "31",
                "400",
                "-5",
                "1.5",
                "999999999",
                "1000000000",
            ],
            "plaintiff_agent": ["律师", "公民代理", "无", "本人"],
            "doc_title": [
                "甲公司;乙",
                " 甲公司 ;丙;丁",
                "乙;丙公司",
                "丁公司；戊",
                'a\\b\r\n"c"\r',
            ],
        }
        values |= dict.fromkeys(
            ("claim_amount", "judgment_amount", "support_rate"), numbers
        )
        return {
            name: self.cell(values.get(name, flags)) for name in (*FIELDS, "doc_title")
        }

    def preview_cells(self) -> dict:
        return self.case_cells() | {
            "source_file": f"{self.key(140)}.html",
            "raw_amount_snippet": self.cell(
                ["诉讼请求：3万元", "诉讼请求：\n5元", '"无"\\']
            ),
            "parse_error": self.choice([None, None, "", "", " ", "bad page"]),
        }

    def preview_file(self) -> str:
        header_by_column = headers(PREVIEW_COLUMNS) | {"note": "备注"}
        columns = self.sample(
            list(header_by_column), self.randint(1, len(header_by_column))
        )
        buffer = io.StringIO()
        line_end = self.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=line_end,
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header_by_column[name] for name in columns)
        for _ in range(self.randint(0, 6)):
            writer.writerows(
                [list(map(self.preview_cells().get, columns))] * self.choice([1, 1, 2])
            )
            buffer.write(self.choice(["", "", line_end]))
        return self.choice(
            ["", "\N{BYTE ORDER MARK}"]
        ) + buffer.getvalue().removesuffix(self.choice(["", line_end]))


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write all edge-case tables to the folder and return its path."""
    generator = _EdgeCaseGenerator(seed)
    entry = '{"链接": "x"}'
    json_edge_cases = [
        None,
        "",
        " ",
        "null",
        "7",
        '"[]"',
        entry,
        "[]",
        f" [{entry}]\n",
        f"[{entry}",
        f"[{entry},]",
        "[NaN]",
    ]
    json_edge_cases += [
        f"[{entry}] x",
        f"[{entry}]]",
        f"[{entry}]}}",
        f"[{entry}],[]",
        '[],"value":[]',
        "[{'链接': 'x'}]",
        "[01]",
    ]
    json_edge_cases += [
        f"\N{BYTE ORDER MARK}[{entry}]",
        '["a\tb"]',
        '["' + chr(92) + 'u007b}"]',
        "{]",
        "{} {}",
    ]
    lists = [
        {
            "list_id": n,
            "written_at": generator.time(9, 60),
            "max_items": generator.choice([None, 0, -1, 4]) if n else 0,
            "content": content,
        }
        for n, content in enumerate(
            [
                generator.list_file(90),
                *(generator.list_file(12) for _ in range(14)),
                *json_edge_cases,
            ]
        )
    ]
    targets = [entry for entry in brute_force.list_entries(lists) if entry["url"]]
    file_names = sorted({entry["source_file"] for entry in targets})
    file_names = generator.sample(file_names, len(file_names) // 2) + [
        f"saved {n}.html" for n in range(150)
    ]
    file_names += [" padded.html", "a.HTML", "b.html.part", "old/c.html"]
    unlisted_targets = [{"list_id": 1, "url": f"gone/{n % 9}"} for n in range(12)]
    responses = [
        {
            "response_id": n,
            "list_id": target["list_id"],
            "url": target["url"],
            "tried_at": generator.time(60, 30),
        }
        | {
            "html": generator.response_html(),
            "error": generator.choice([None, "", "timed\tout"]),
        }
        for n, target in enumerate(generator.choices(targets, k=330) + unlisted_targets)
    ]
    versions = [generator.case_cells() for _ in range(120)]
    exports = [
        versions[(file_id + generator.randrange(2)) % 120]
        | {"source_file": f"{file_id}.html", "exported_at": generator.time(90, 3600)}
        for file_id in (generator.key(120) for _ in range(420))
    ]
    reviews = [
        {
            "review_id": n,
            "doc_id": generator.key(420),
            "reviewed_at": generator.time(2, 60),
        }
        | {
            "outcome": generator.choice([None, *OUTCOMES, *["败诉"] * 16]),
            "claim_amount": generator.choice([None, 535.0, 20000.0]),
        }
        for n in range(900)
    ]
    tables = {
        "crawl_runs": [generator.crawl(n) for n in range(32)],
        "listing_rows": generator.delivered(
            [generator.listing_row() for _ in range(700)], "crawl_id", "page_no", "pos"
        ),
        "list_files": lists,
        "fetch_responses": generator.delivered(responses, "response_id"),
        "raw_pages": [
            {
                "source_file": name,
                "content": generator.page_bytes(),
                "landed_at": generator.time(3, 86400),
            }
            for name in file_names
        ],
        "decision_texts": [generator.decision(n) for n in range(-5, 400)],
        "review_labels": reviews,
        "preview_files": [
            {"file_id": n, "content": text}
            for n, text in enumerate(
                [None, "", *(generator.preview_file() for _ in range(40))]
            )
        ],
        "preview_rows": generator.delivered(
            [
                generator.preview_cells() | {"parsed_at": generator.time(30, 3 * 3600)}
                for _ in range(300)
            ],
            "source_file",
            "parsed_at",
        ),
        "case_rows": generator.delivered(exports, "source_file", "exported_at"),
        "provinces": [
            {"priority": n, "province": name}
            for n, name in ((29, "青海"), (1, "北京"), (21, "海南"))
        ],
        "place_names": [
            {"priority": n, "place": place, "province": province}
            for n, place, province in PROVINCE_LOOKUP_ROWS
        ],
    }
    for name, rows in tables.items():
        write_rows(folder, name, rows)
    return str(folder)
