"""Generate random tables from small pools of values so that ties, duplicates and edge cases are common.

All content is synthetic test data, including the corrupt archives and malformed markup.
"""

import random
import zipfile
from datetime import date, timedelta

from forecourt.functions.text import BYTE_ORDER_MARK
from forecourt.layout import FIELDS
from tests.support import HEADER, BASE_TIMESTAMP, zip_bytes

PRICES = [
    "5,00",
    "5.00",
    "5,01",
    "5.01",
    "5.125",
    "R$ 5,499",
    "4,2",
    "6",
    "5.50",
    "4.99",
    "5.75",
]
EDGE_CASE_PRICES = [
    None,
    "",
    " ",
    "abc",
    "NaN",
    "0",
    "-1,5",
    "-0.005",
    "R5",
    "$5.5",
    "1e1",
    ".99",
    "6.",
    "1.234,56",
    "51,9",
]
EDGE_CASE_PRICES += [
    "\xa05.49 ",
    "5,00005",
    "999999999",
    "99999,9999",
    "５",
    "5.1\t",
    "Valor de Venda",
]
DAY_OFFSETS = (0, 1, 4, 9, 30, 34, 61, 62, 150, 366, 430)
DATES = [
    (date(2023, 11, 1) + timedelta(days)).strftime("%d/%m/%Y") for days in DAY_OFFSETS
]
EDGE_CASE_DATES = [
    None,
    "",
    "31/02/2024",
    "1/1/2024",
    "01/01/1899",
    "2024-01-01",
    "01/01/2024 ",
    "29/02/2024",
    "31/12/2019",
]
FIELD_VALUES = {
    "state": ["SP", "SP", "SP", "PE", "PE", "sp", "SP ", "a/b", "", None],
    "city": [
        "RECIFE",
        "RECIFE",
        "SÃO PAULO",
        "SAO PAULO",
        "sao  paulo",
        "😀",
        "￮",
        "",
        None,
    ],
    "station": [
        "POSTO A",
        "POSTO B",
        "POSTO C",
        "Posto-A",
        "D'OESTE",
        "X; Y",
        "N/A",
        "",
        None,
    ],
    "tax_id": [*(f"{number:02}" for number in range(12)), "", None],
    "street": [*(f"RUA {number}" for number in range(60)), "", None],
    "street_number": ["1", "2", "3", "S/N", "S/N", "", None],
    "neighborhood": ["CENTRO", "PINA", "DERBY", "TORRE", "N/A", "\xa0", "", None],
    "product": ["GASOLINA", "ETANOL", "DIESEL", "DIESEL S10"] * 3
    + ["GNV", "Diesel", "", None],
    "brand": ["ALFA", "BETA", "GAMA", "SEM BANDEIRA", "", None],
}
TITLES = [
    "Diesel 2020",
    "Diesel 2020",
    "Diesel 2020 1",
    "Diesel 2020 2",
    "Diesel 2020-1-1",
]
TITLES += ["Diesel", "diesel 2021", ""]
TITLES += [
    "- Diesel_ 2021 -",
    "&Aacute;lcool&nbsp; <b>01/2025</b>",
    "A&#x301;lcool 2022",
    "&lt;b&gt; 1&ordm; ﬁm",
    "価格",
]
TITLES += ["Combustíveis Automotivos<!-- x --> e Diesel 2022, 2023"]
BUTTONS = [
    '<button id="btnDownloadUrl" data-url="{}">Baixar</button>',
    "<BUTTON Data-Url='{}' title='a > b' ID='btnDownloadUrl'>",
    '<button id="btnVer" data-url="x"></button><button\nid = btnDownloadUrl data-url="{}"><button id="btnDownloadUrl">',
    '<button id="btnDownloadUrl">',
    '<button data-id="btnDownloadUrl" id="btndownloadurl" data-url="{}">',
    '<!-- <button id="btnDownloadUrl" data-url="{}"> -->',
    "",
]
HTML_FILLERS = [
    "",
    "<p>1 < 2<br>",
    "<!-- <h4>Diesel 2020</h4> -->",
    "<script>a='<h4>x</h4><!--'</script>",
    "<h40>x</h40>",
]
HTML_FILLERS += [
    '<a title="<h4>x</h4>">',
    "<style>h4 {} /* <h4> */</style>",
    "<h3>Diesel 2024</h3>",
]
FOLDERS = ["/a", "/a", "/a/b.part", "/cópia 2", "/../up", "a", ""]
URLS = [f"u?n={number}&region=1" for number in range(16)]


def generate_tables(seed):
    rng = random.Random(seed)
    uploads, upload_lines = _uploads(rng)
    return {
        "price_rows": _generate_price_rows(rng),
        "uploads": uploads,
        "upload_lines": upload_lines,
        "catalog_pages": _generate_pages(rng),
        "downloads": _generate_downloads(rng),
        "landing_files": _generate_landing_files(rng),
    }


def _generate_timestamp(rng):
    return BASE_TIMESTAMP - timedelta(days=rng.choice([0, 0, 1, 400, 700, 732]))


def _generate_record(rng):
    return {
        **{name: rng.choice(values) for name, values in FIELD_VALUES.items()},
        "sale_price": rng.choice(PRICES if rng.random() < 0.8 else EDGE_CASE_PRICES),
        "collected_on": rng.choice(DATES if rng.random() < 0.9 else EDGE_CASE_DATES),
    }


def _generate_price_rows(rng):
    files = {
        f"{index}.csv": [_generate_record(rng) for _ in range(n_rows)]
        for index, n_rows in enumerate([900, 400, 80, 30])
    }
    files["copy.csv"] = files["2.csv"][::-1]
    files["second copy.csv"] = files["2.csv"]
    files["near copy.csv"] = files["3.csv"] + files["3.csv"][:1]
    files["null first.csv"] = [{"state": None, "city": "X"}]
    files["null last.csv"] = [{"state": "X", "city": None}]
    files["empty last.csv"] = [{"state": "X", "city": ""}]
    return [
        {**row, "source_file": name, "loaded_at": _generate_timestamp(rng)}
        for name, rows in files.items()
        for row in rows
    ]


def _generate_file_lines(rng):
    quoted_header = ";".join(f'"{name}"' for name in HEADER.split(";"))
    headers = [HEADER] * 4 + [BYTE_ORDER_MARK + HEADER, BYTE_ORDER_MARK + quoted_header]
    headers += [HEADER + ";Turno", HEADER.replace(";", "\t")]
    headers.append(HEADER.replace("Municipio;Revenda", "Revenda;Municipio"))
    lines = [rng.choice(headers)] * (rng.random() < 0.9)
    for _ in range(rng.choice([0, 3, 40, 60])):
        fields = [value or "" for value in map(_generate_record(rng).get, FIELDS)]
        quoted = [
            f'"{field}"' if ";" in field or rng.random() < 0.1 else field
            for field in fields
        ]
        row_variants = [
            fields,
            quoted,
            quoted,
            quoted,
            fields + ["x"],
            fields[:13],
            fields[:12],
            [HEADER],
            [""],
            ["\xa0 "],
        ]
        lines += [";".join(rng.choice(row_variants))] * rng.choice([1, 1, 2])
    return lines


def _uploads(rng):
    file_names = [
        f"{name}.csv"
        for name in ("a", "a", "b", "B", "c d", "_e", "f/g", "h", "i", "j")
    ]
    file_names += ["k.CSV", "l.csv.part"]
    uploads = [
        (upload_id, rng.choice(file_names), _generate_timestamp(rng))
        for upload_id in rng.sample(range(-5, 60), 36)
    ]
    lines = [(999, 1, HEADER)]
    for upload_id, _, _ in uploads:
        first_line_no, step = rng.choice([(1, 1), (0, 1), (7, 3)])
        texts = _generate_file_lines(rng) if rng.random() < 0.9 else []
        lines += [
            (upload_id, first_line_no + step * index, text)
            for index, text in enumerate(texts)
        ]
    rng.shuffle(lines)
    return uploads, lines


def _generate_pages(rng):
    def generate_entry():
        tag = rng.choice(["h4", "H4"])
        button = rng.choice(BUTTONS[:3] * 2 + BUTTONS)
        url = rng.choice(URLS).replace("&", rng.choice(["&", "&amp;"]))
        heading = f"<{tag}{rng.choice(['', ' class=t'])}>{rng.choice(TITLES)}</{tag}>"
        return heading + rng.choice(HTML_FILLERS) + button.format(url)

    def generate_html():
        if rng.random() >= 0.9:
            return None
        return rng.choice(HTML_FILLERS) + "".join(
            generate_entry() for _ in range(rng.choice([0, 4, 12]))
        )

    return [
        (
            page_id,
            rng.choice("pqr"),
            _generate_timestamp(rng),
            rng.choice(FOLDERS),
            generate_html(),
        )
        for page_id in rng.sample(range(100), 24)
    ]


def _generate_downloads(rng):
    def generate_csv():
        line_ending = rng.choice(["\n", "\r\n", "\r"])
        text = line_ending.join(_generate_file_lines(rng)) + rng.choice(
            [line_ending, "", line_ending * 2]
        )
        return text.encode(rng.choice(["utf-8", "utf-8", "latin-1"]), "replace")

    def generate_archive():
        members = {
            "d/": b"",
            "note.txt": b"hi\n",
            "d/região.csv": generate_csv(),
            "e.csv": b"",
            "../x.csv": generate_csv(),
        }
        return zip_bytes(*members.items())

    uncompressed_zip = zip_bytes(
        ("ok.csv", generate_csv()),
        ("bad.txt", b"intact"),
        compression=zipfile.ZIP_STORED,
    )
    corrupt_zip = uncompressed_zip.replace(b"intact", b"broken")
    files = [("a.csv", generate_csv()) for _ in range(9)] + [
        ("a.zip", generate_archive()) for _ in range(5)
    ]
    files += [
        ("a.zip", generate_archive()[:-30]),
        ("a.zip", corrupt_zip),
        ("a.zip", zip_bytes()),
        ("a.zip", b""),
        ("a.zip", None),
    ]
    files += [
        ("a.zip", zip_bytes(("A.CSV", generate_csv()))),
        ("a.csv", None),
        ("a.csv", b""),
    ]
    files += [("a.txt", None), ("a.ZIP", generate_archive())]
    rng.shuffle(files)
    return [
        (download_id, rng.choice(URLS[1:]), name, _generate_timestamp(rng), payload)
        for download_id, (name, payload) in enumerate(files)
    ]


def _generate_landing_files(rng):
    file_names = [
        "diesel_2020.csv",
        "diesel_2020_2.csv",
        "diesel_2020_03.csv",
        "diesel_2020_1_1.csv",
        ".csv",
    ]
    file_names += ["b.zip", "c.CSV", "d.part.csv", "e.PART", "f.partial"]
    paths = {f"{rng.choice(FOLDERS)}/{rng.choice(file_names)}" for _ in range(40)}
    paths |= {
        "diesel.csv",
        "/busy/a.csv",
        "/busy/b.csv.part",
        "/busy/sub/a.zip",
        "/idle/a.txt",
    }
    return [
        (path, _generate_timestamp(rng), rng.randrange(3)) for path in sorted(paths)
    ]
