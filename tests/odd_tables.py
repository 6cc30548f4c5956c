"""Small input tables with edge cases and malformed rows. All test data is synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.image_files import bmp, png, random_image

LONG = pa.int64()
TEXT = pa.string()
VECTOR = pa.list_(pa.float32())
SCHEMAS = {
    "ratings": {
        "line_no": LONG,
        "user_id": LONG,
        "movie_id": LONG,
        "rating": pa.float64(),
        "rated_at": LONG,
    },
    "rating_lines": {"line_no": LONG, "file_name": TEXT, "line": TEXT},
    "movies": {
        "line_no": LONG,
        "movie_id": LONG,
        "title": TEXT,
        "flags": pa.list_(pa.int32()),
    },
    "movie_lines": {"line_no": LONG, "line": pa.binary()},
    "genre_lines": {"line_no": LONG, "line": TEXT},
    "user_profiles": {
        "user_id": LONG,
        "age": pa.int32(),
        "gender": TEXT,
        "occupation": TEXT,
        "zip_code": TEXT,
    },
    "user_vectors": {"user_id": LONG, "features": VECTOR},
    "movie_vectors": {"movie_id": LONG, "features": VECTOR},
    "page_lines": {"line_no": LONG, "line": TEXT},
    "rental_lines": {"line_no": LONG, "file_name": TEXT, "line": TEXT},
    "face_files": {"file_path": TEXT, "file_bytes": pa.binary()},
    "basis_lines": {"line_no": LONG, "line": TEXT},
}
MAX_LONG = 2**63 - 1
USER_IDS = [1, 789, -4, 0, MAX_LONG, -MAX_LONG - 1, *range(10, 50)]
MOVIE_IDS = [50, 123, -7, 7_000_000_001, MAX_LONG, *range(1, 40)]
NAN, INFINITY = float("nan"), float("inf")


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to Parquet in random row order and return the job input directory."""
    for name, table in tables.items():
        shuffled = [
            table[index] for index in np.random.default_rng(0).permutation(len(table))
        ]
        write_parquet_file(data_dir / f"{name}.parquet", name, shuffled)
    return str(data_dir)


def write_parquet_file(path: Path, name: str, table: list[tuple]) -> None:
    records = [dict(zip(SCHEMAS[name], row, strict=True)) for row in table]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])), path)


def rows() -> dict[str, list[tuple]]:
    raw_ratings = add_line_numbers([("day-1.tsv", line) for line in _rating_lines()])
    return {
        "ratings": add_line_numbers(_ratings()),
        "rating_lines": raw_ratings + raw_ratings[::4],
        "movies": add_line_numbers(_movies()),
        "movie_lines": add_line_numbers(zip(_movie_lines())),
        "genre_lines": add_line_numbers(
            zip(
                [
                    "Old|0",
                    "Kids' Hour|1",
                    "Épopée|03",
                    "",
                    "x|y",
                    "New|+0",
                    "z|-1",
                    "|4",
                ]
            )
        ),
        "user_profiles": _profiles(),
        "user_vectors": _vectors(USER_IDS[:-3], seed=1),
        "movie_vectors": _vectors(MOVIE_IDS[:-3], seed=2),
        "page_lines": add_line_numbers(zip(_page_lines())),
        "rental_lines": add_line_numbers(
            [("area.csv", line) for line in _rental_lines()]
        ),
        "face_files": _face_files(),
        "basis_lines": add_line_numbers(
            zip(["1,2e-1,-3", "", ",,", "x,,1e999, 1,.5,7,,", "1,2e-1,-3", "4," * 12])
        ),
    }


def add_line_numbers(table) -> list[tuple]:
    return [(7 * index - 20, *row) for index, row in enumerate(table)]


def make_page_line(features: list, label: object, category: str = "news") -> str:
    fields = [
        "http://pages.example/a",
        1,
        '{""title"":""a""}',
        category,
        *features,
        label,
    ]
    return "\t".join(f'"{field}"' for field in fields)


def _ratings() -> list[tuple]:
    rng = np.random.default_rng(3)
    table = []
    for index in range(1200):
        user_id = 1 if index % 3 == 0 else USER_IDS[rng.integers(len(USER_IDS))]
        movie_id = 50 if index % 4 == 0 else MOVIE_IDS[rng.integers(len(MOVIE_IDS))]
        table.append(
            (user_id, movie_id, float(rng.integers(1, 6)), int(rng.integers(400_000)))
        )
    table += [
        (user_id, movie_id, 4.0, 5)
        for user_id in (10, 11, 12, 13, 14, 15)
        for movie_id in MOVIE_IDS[:25]
    ]
    edge_cases = [
        (None, 50, 3.0, 1),
        (1, None, 3.0, 1),
        (None, None, None, None),
        (999, 998, 2.5, None),
    ]
    edge_cases += [(789, 9, rating, 2) for rating in (None, NAN, 0.0, 99.0, -1.0)]
    edge_cases += [
        (10, 1, 5.0, rated_at)
        for rated_at in (-1, 253_402_300_799, 253_402_300_800, MAX_LONG)
    ]
    return edge_cases + table + edge_cases * 3


def _rating_lines() -> list[str | None]:
    invalid = [
        None,
        "",
        "\t\t",
        "1\t2",
        "1 2 3",
        "user\tmovie\trating",
        "1\t2\t\t\t",
        "1\t2\t\t9",
    ]
    invalid += [
        f"{user_id}\t2\t3\t4" for user_id in (" 1", "1.0", MAX_LONG + 1, "", "١", "1\n")
    ]
    invalid += [
        f"1\t2\t{rating}\t4"
        for rating in ("NaN", "0", "5.01", "3.", ".5e1", "3d", "1e999")
    ]
    valid = [
        "+1\t050\t4.5e0",
        "1\t50\t2\tsoon\tapp",
        "1\t50\t1\t500000",
        "1\t50\t3\t500000\t\t",
    ]
    valid += [
        "10\t50\t1\t5",
        "999\t998\t5",
        "11\t123\t2\t-3",
        f"{MAX_LONG}\t-7\t2\t9",
        "555\t1\t4\t1",
    ]
    return invalid + valid


def _movies() -> list[tuple]:
    table = [
        (movie_id, f"Title {movie_id}", [movie_id % 2, 1, 1, movie_id % 3])
        for movie_id in MOVIE_IDS[:-4]
    ]
    edge_cases = [
        (50, ' "Again" ', [2, None, 0, 1, 1, 1]),
        (123, None, None),
        (1, "", []),
        (None, "No id", [1]),
    ]
    return table + edge_cases


def _movie_lines() -> list[bytes | None]:
    # Some lines intentionally contain Latin-1 bytes.
    lines = [
        b"1|A",
        b"2",
        b"3|",
        b"1|B",
        None,
        b"",
        b"|||",
        b"x|Bad id",
        b" 4|Padded",
        b"123|Named",
    ]
    lines += [
        b"5|A\xe9B|d||u|1|0|1|1",
        "6|Café|d||u|01|1| 1|1|1|1||".encode(),
        b"7||d",
        b"8|Title 8",
    ]
    return [
        *lines,
        b"900|Pipe|inside|d||u|1|1",
        b"+901|\xff\xfe",
        b"99999999999999999999|Huge",
    ]


def _profiles() -> list[tuple]:
    edge_cases = [
        (1, None, None, None, None),
        (10, 0, "F", "  ", "01"),
        (11, 999, "", "baker", "A1"),
    ]
    edge_cases += [(12, 30, "\t", " Baker", "1"), (13, None, "M", "baker", "1")]
    return edge_cases + [
        (user_id, 20 + user_id, "F", "baker", "00123") for user_id in range(15, 45)
    ]


def _vectors(ids: list[int], seed: int) -> list[tuple]:
    vectors = (
        np.random.default_rng(seed).integers(-8, 9, size=(len(ids), 50)) / 16
    ).tolist()
    vectors[5::3] = [vectors[2]] * len(vectors[5::3])
    edge_cases = [
        None,
        [],
        [1.0] * 49,
        [1.0] * 51,
        [0.0] * 50,
        [-0.0] * 50,
        [0.0, None],
    ]
    edge_cases += [
        [1.0] * 25 + [value] + [1.0] * 24 for value in (None, NAN, INFINITY, -INFINITY)
    ]
    vectors[-len(edge_cases) :] = edge_cases
    vectors[9] = [2 * value for value in vectors[0]]
    return list(zip(ids, vectors))


def _page_lines() -> list[str | None]:
    rng = np.random.default_rng(4)
    categories = ["?", "?", "?", "news", "News", "news ", "", "café", "😀", "￮"]
    lines = []
    for index in range(160):
        label = int(rng.integers(2))
        features = np.round(rng.normal(0.3 * label, 1, 22), 2).tolist()
        features[:4] = (
            round(rng.random() * 0.8 + 0.2 * label, 1),
            0.1,
            int(rng.pareto(1) * 9),
            "?",
        )
        features[4] = ["?", "-0.0", "1E-2", "+3"][index % 4]
        lines.append(make_page_line(features, label, categories[index % 10]))
    base_features = [1] * 21
    edge_cases = [
        None,
        "",
        "\t",
        "a\tb",
        lines[0] + '\t""',
        lines[0].replace("title", "ti\ttle"),
    ]
    edge_cases += [
        make_page_line([*base_features, value], 1)
        for value in ("n/a", "NaN", "", "1e999", " 1", "1?", "??", "1.")
    ]
    edge_cases += [
        make_page_line([*base_features, 1], label)
        for label in ("?", 2, "1.0", "", "1\n")
    ]
    return (
        lines
        + edge_cases
        + [
            lines[1],
            lines[2] + "\t\t",
            lines[3].replace('"', ""),
            make_page_line([*base_features, '1"5'], 0),
        ]
    )


def _rental_lines() -> list[str | None]:
    rng = np.random.default_rng(5)
    lines = []
    for index in range(150):
        categoricals = [*rng.integers(1, 5, size=4), 0, *rng.integers(2, size=3)]
        counts = [
            index % 9,
            20 * categoricals[0],
            index % 9 + 20 * categoricals[0] + (index % 17 == 0),
        ]
        fields = [index, "2021-03-04", *categoricals, *rng.random(4).round(2), *counts]
        lines.append(",".join(map(str, fields)))

    def replace_field(position: int, value: object) -> str:
        fields = lines[1].split(",")
        return ",".join([*fields[:position], str(value), *fields[position + 1 :]])

    edge_cases = [
        None,
        "",
        "1,2",
        "1,2,,",
        "instant,dteday,season",
        lines[0] + ",,",
        lines[0] + ",1",
    ]
    edge_cases += [
        replace_field(1, day)
        for day in ("2021-02-30", "2021-3-4", "2020-02-29", "2021-03-04T00")
    ]
    edge_cases += [
        replace_field(2, season) for season in ("", " 1", "03", "-2", "77", "78", "79")
    ]
    return lines + edge_cases + [replace_field(10, "NA"), replace_field(15, MAX_LONG)]


def _face_files() -> list[tuple]:
    shapes = [
        (9, 7, 3),
        (50, 50, 1),
        (3, 61, 4),
        (1, 1, 3),
        (12, 12, 1),
        (20, 5, 3),
    ] * 3
    images = [
        png(random_image(seed, *shape), range(seed % 5 + 1))
        for seed, shape in enumerate(shapes)
    ]
    images += [images[0]] * 3 + [
        bmp(random_image(30, 5, 7, 3)),
        bmp(random_image(31, 4, 4, 3), True),
    ]
    # These files are intentionally truncated or contain no image data.
    corrupt_images = [
        None,
        b"",
        b"BM is how this note starts",
        images[0][:-1],
        images[1][:40],
        images[-2][:-1],
    ]
    files = [
        (f"file:/data/faces/s {n % 3}/{n}.PNG", data)
        for n, data in enumerate(images + corrupt_images)
    ]
    paths = [
        "file:/data/faces/s/old/a.png",
        "/data/faces/s/file:b",
        "file:/data/faces//c",
        "file:/Data/faces/s/d",
    ]
    return files + [(path, images[2]) for path in paths]
