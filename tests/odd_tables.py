"""Small synthetic source tables with a high rate of edge cases.

Values are sampled from short lists, so duplicate keys, sort-order ties and nulls are common.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from caremill.plans.gaps.rules import V1
from caremill.plans.students.class_files import FIELDS
from caremill.sources.schemas import TABLES
from tests.support import add_rows, utc

MEMBERS = ["M000000000"] * 4 + ["M000000007", "M1", "M2", "M3", "", None]
NPIS = ["9000000001", "9000000001", "11", "12", "13", "", None]
NAMES = [
    *(
        "Annabel Lee",
        "annabel lee",
        "Annabel Lea",
        "Anabel Li",
        "Annabell Leigh",
        "Ånnabel Lee",
    ),
    *("Bo Whitman", "Bo Witman", "Bo Whit", "Quorvane Laboratory", "", None),
]
CODES = ["QZ10.1", "qz10.1", "\xa0QZ10.1\t", "XA01", " xa01", "ZB2", "", None]
SOURCES = [
    *(
        "Client EHR",
        "client list",
        "Vendor AI",
        "VENDOR REVIEW",
        "Regulator File",
        "Regulator",
    ),
    *("Claim Feed", " Vendor AI", "Lab Feed", None),
]
GAP_TYPES = (
    ["Known"] * 3
    + ["Suspected"] * 2
    + ["SUSPECT", "Unknown", "Known Suspect", "", None]
)
REASONS = [reason for reasons in V1.decisions.values() for reason in reasons] + [
    "add",
    None,
]
VERSIONS = ["v28", "v24", "v08", "V28", "28", " v24", None]
CONDITIONS = ["18", "18", " 18", "85a", None]
DAYS = [date(2024, 2, 1) + timedelta(n) for n in (0, 0, 0, 2, 9, 17, 40, 60, 100)] + [
    None
]
TIMES = [utc(2024, 3, 1), utc(2025, 7, 1), utc(2025, 8, 2, 3, 4, 5, 678901), None]
PATIENTS = [f"patients/{key}" for key in ("test1", *(f"p{n}" for n in range(40)))]


class EdgeCaseTableGenerator:
    """Generate edge-case rows, with one method named after each source table."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        patient_paths = [*PATIENTS[:12], "patients/gone"]
        paths = {
            f"{self.pick(patient_paths)}/gaps/g{self.random.randrange(150)}"
            for _ in range(260)
        }
        self.gap_paths = [*sorted(paths), "gaps/g1", "g2", "patients/p1/gaps/"]

    def some(self, make_element, max_size: int = 3) -> list | None:
        """Return ``None`` or a list of 0 to ``max_size`` generated elements."""
        size = self.random.randint(-1, max_size)
        return None if size < 0 else [make_element() for _ in range(size)]

    def nested(self, make_element, max_size: int = 3) -> list | None:
        """Like ``some``, but each element has a 10% chance of being null."""
        return self.some(
            lambda: make_element() if self.random.random() < 0.9 else None, max_size
        )

    def repeated(self, rows: list) -> list:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def conditions(self) -> list | None:
        return self.nested(
            lambda: (self.pick(VERSIONS), self.pick(CONDITIONS), self.pick("xy"))
        )

    def claims(self) -> list:
        pick = self.pick

        def make_diagnosis() -> tuple:
            return (
                "ICD-10",
                pick(CODES),
                pick([True, False, None]),
                pick(TIMES),
                self.conditions(),
            )

        rows = [
            {
                "claim_id": f"C{self.random.randrange(120)}",
                "member_id": pick(MEMBERS),
                "service_year": pick([2023, 2024, None]),
                "icd_details": self.nested(make_diagnosis),
                "rendering_provider_npi": self.some(lambda: pick(NPIS)),
                "allowable": pick([True, True, False, None]),
                "paid_amount": pick([-5.5, 0.1, 20.0, 1e21, None]),
                "service_start_date": pick(DAYS),
                "claim_category": pick(["Practice", None]),
                "loaded_at": pick(TIMES),
                "last_updated_at": pick(TIMES),
                "rendering_provider_name": pick(NAMES),
                "member_state": pick(["QA", "QB", None]),
            }
            for _ in range(200)
        ]
        near_duplicates = [{**row, "member_state": "QC"} for row in rows[::3]]
        return self.repeated(rows + near_duplicates)

    def encounters(self) -> list:
        pick = self.pick
        days = [
            day + timedelta(n) for day in DAYS if day for n in (0, 0, 1, -7, 8, 10)
        ] + [None]
        members = [*MEMBERS, "M9"]
        states = ["QA", "QC", None]
        return [
            (
                n,
                pick(members),
                pick(days),
                pick(NPIS),
                pick(NAMES),
                pick(states),
                TIMES[0],
            )
            for n in self.random.sample(range(1000), 300)
        ]

    def providers(self) -> list:
        pick = self.pick
        npis = ["11", "11", "12", "14", None]
        return self.repeated(
            [
                (pick(npis), pick(["T1", "T2", None]), "Group", pick(NAMES), None)
                for _ in range(8)
            ]
        )

    def member_providers(self) -> list:
        pick = self.pick
        start_dates = ["01-01-2023", "1-5-2024", "2024-01-01", "2025", None]
        end_dates = [
            "12-31-2024",
            "2-1-2025",
            "02-30-2025",
            "12-31-9999",
            "TBD",
            "",
            None,
        ]
        members = [member for member in MEMBERS if member != "M3"]
        return self.repeated(
            [
                (
                    pick(members),
                    pick(NPIS),
                    pick(NAMES),
                    pick(start_dates),
                    pick(end_dates),
                )
                for _ in range(35)
            ]
        )

    def member_years(self) -> list:
        years = [2023, 2024, 2025, None]
        markets = ["North", "South", None]
        return [
            (self.pick(MEMBERS), self.pick(years), self.pick(markets))
            for _ in range(40)
        ]

    def member_gaps(self) -> list:
        pick = self.pick

        def make_claim() -> tuple:
            return pick(["N1", "N2", None]), self.nested(
                lambda: (pick(NPIS), pick(NAMES)), 2
            )

        def make_visit() -> tuple:
            return (
                pick(SOURCES),
                pick([(pick(DAYS),), None]),
                self.nested(make_claim, 2),
            )

        years = [2022, 2023, 2024, 2025, None]
        rows = [
            (pick(MEMBERS), pick(years), self.conditions(), self.nested(make_visit))
            for _ in range(250)
        ]
        return self.repeated(rows)

    def patients(self) -> list:
        pick = self.pick
        return [
            {
                "doc_path": path,
                "member_id": pick(MEMBERS),
                "first_name": pick(["Ann", " ANN", "Bo", "", None]),
                "last_name": pick(["Lee", "Whit", None]),
                "date_of_birth": pick(["1950-01-02", "01/02/1950", None]),
                "blood_group": pick(["O+", "O+", "o+", None]),
                "icd_codes": self.some(lambda: pick(["QZ10.1", "XA01", None])),
                "billed_amount": pick([9999.99, 10000.0, 25000.0, None]),
                "created_at": pick(TIMES),
                "updated_at": pick(TIMES),
            }
            for path in PATIENTS
        ]

    def body(self) -> str | None:
        pick = self.pick
        fields = {
            **{
                name: pick(["Ann", "Bo", ""])
                for name in ("first_name", "last_name", "name")
            },
            **{
                name: pick("abc")
                for name in ("date_of_birth", "report_link", "Member_id")
            },
            "member_id": pick(["M000000000", "M1"]),
            "blood_group": "O+",
            "icd_code": pick(["QZ10.1", "XA01"]),
            "icd_codes": pick([[], ["XA01", ""]]),
            "patient_details": pick([{}, {"note": "}{", "visits": [1, None]}]),
            "billed_amount": pick([7, 10.25, "12.50", "-3"]),
        }
        for name in self.random.sample(sorted(fields), pick([0, 0, 1, 3])):
            fields[name] = pick(
                [None, 4, True, "n/a", ["a", 1], [None], {"a": "b"}, "{}"]
            )
        for name in self.random.sample(sorted(fields), pick([0, 0, 1, 8])):
            del fields[name]
        text = json.dumps(fields, indent=pick([None, 1]))
        malformed_bodies = [
            None,
            "",
            "null",
            text[:-1],
            f"[{text}]",
            text + "x",
            text + text,
            "{'a': 1}",
        ]
        return pick(malformed_bodies) if self.random.random() < 0.15 else f" {text}\n"

    def patient_requests(self) -> list:
        ops = ["create", "patch", "patch", "report", "search", "list"] * 5 + [
            "delete",
            "PATCH",
        ]
        targets = [*PATIENTS, "patients/gone", "", None, None]
        return [
            (n, self.pick(TIMES[:3]), self.pick(ops), self.pick(targets), self.body())
            for n in self.random.sample(range(1000), 450)
        ]

    def care_gaps(self) -> list:
        pick = self.pick
        return [
            {
                "doc_path": path,
                "gap_type": pick(GAP_TYPES),
                "gap_status": pick(["Open", "closed", "CLOSED ", None]),
                "yos": pick(["2023", "2024", "2025", "2024 ", "24", None]),
                "hcc_code": pick(CONDITIONS),
                "hcc_description": pick(["x", None]),
                "hcc_model_version": pick(["28", "24", *VERSIONS]),
            }
            for path in self.gap_paths
        ]

    def child_paths(self, collection: str, count: int) -> list[str]:
        hot_keys = [self.gap_paths[0]] * (len(self.gap_paths) // 2)
        parents = [*self.gap_paths, *hot_keys, "patients/p1/gaps/gone"]
        return [f"{self.pick(parents)}/{collection}/{n}" for n in range(count)] + [
            f"{collection}/0",
            collection,
        ]

    def gap_diagnoses(self) -> list:
        paths = self.child_paths("dx", 700)
        return self.repeated(
            [(path, self.pick(CODES), self.pick(SOURCES)) for path in paths]
        )

    def gap_feedback(self) -> list:
        pick = self.pick
        rows = [
            {
                "doc_path": path,
                "action_reason": pick(REASONS),
                "updated_at": pick(TIMES),
                "selected_medical_codes": self.some(lambda: pick(CODES)),
                "gap_type": pick(GAP_TYPES),
                "user_first_name": pick(["Ann", "Ann Bo", None]),
                "user_last_name": pick(["Lee", "Bo Lee", None]),
                "user_npi": pick(NPIS),
            }
            for path in self.child_paths("feedback", 500)
        ]
        return self.repeated(rows)

    def text_file(self, header: str, make_line, malformed_lines: list[str]) -> str:
        lines = [self.pick([header] * 9 + [""]), *(self.some(make_line, 14) or [])]
        if self.random.random() < 0.3:
            lines.insert(
                self.random.randint(1, len(lines)), self.pick(["", *malformed_lines])
            )
        line_ending = self.pick(["\n", "\r\n"])
        return line_ending.join(lines) + self.pick(["", line_ending])

    def inbox_files(self) -> list:
        pick = self.pick
        ids = ["1", "1", "1", "2", "+3", '"4"', "9223372036854775807", "", '""']
        names = ["Engineer", "DevOps", " Zoë", '"a, ""b"""', "back\\slash", '""', ""]
        days = ["2021-03-15", "2022-01-09", "2024-02-29", ""]
        salaries = ["10.50", "-2", ""]
        locations = ["India", "India", "india", "Indonesia", ""]
        budgets = ["500000", "500001", ""]
        numbers = [
            "1",
            "2",
            "3",
            " 04\t",
            "-1",
            "+2",
            "9223372036854775807",
            "2.0",
            "n/a",
            "",
        ]
        passed_values = ["yes", "yes", " YES\t", "no", "maybe", "yes,extra"]

        def make_line_factory(*column_values: list[str]):
            return lambda: ",".join(map(pick, column_values))

        student_values = [
            {"sex": ["F", "", '"M'], "passed": passed_values}.get(name, numbers)
            for name in FIELDS
        ]
        malformed_csv_lines = [
            "1,a",
            " ",
            '1,a"b,c,2,2024-01-01,1',
            "1,a,b,2,2023-02-29,1",
            " 1,a,b,2",
            '1,"a,2',
        ]
        csv_specs = {
            "employees": (
                "emp_id,first_name,last_name,dept_id,join_date,salary",
                make_line_factory(ids, names, names, ids, days, salaries),
            ),
            "departments": (
                "dept_id,dept_name,location,budget",
                make_line_factory(ids, names, locations, budgets),
            ),
            "projects": (
                "proj_id,proj_name,dept_id",
                make_line_factory(ids, names, ids),
            ),
            "students": (",".join(FIELDS), make_line_factory(*student_values)),
        }
        files = [
            (
                f"{dataset}/f{n % 5}{pick(['.csv'] * 5 + ['.CSV'])}",
                self.text_file(*csv_specs[dataset], malformed_csv_lines),
            )
            for dataset, count in zip(csv_specs, (25, 5, 5, 25))
            for n in range(count)
        ]
        files += [("claims_json/f.json", text) for text in self.json_documents()]
        malformed_json_lines = [
            '{"claim_id": "C',
            "[{}]",
            '{"paid_amount": "x"}',
            "{}{}",
            "null",
        ]
        files += [
            (
                "claims_jsonl/f.jsonl",
                self.text_file("{}", self.claim_text, malformed_json_lines),
            )
            for _ in range(20)
        ]
        timestamps = [utc(2026, 1, 1), utc(2026, 9, 1)]
        self.random.shuffle(files)
        return [
            (n, name, pick(timestamps), text) for n, (name, text) in enumerate(files)
        ]

    def claim_text(self, indent: int | None = None) -> str:
        fields = {
            "claim_id": self.pick(["C1", None]),
            "remark": 'a}{b "c" \\ é \n ]',
            "icd_details": self.pick(
                [None, [], [{"icd_code": "XA01", "hcc_details": [{}]}]]
            ),
            "rendering_provider_npi": self.pick([[], [None, "11"], ["12"]]),
            "service_start_date": "2024-02-29",
            "paid_amount": self.pick([3, 0.1]),
            "last_updated_at": "2024-01-02T03:04:05.000006+01:00",
        }
        selected_fields = self.random.sample(
            sorted(fields), self.random.randint(0, len(fields))
        )
        return json.dumps(
            {name: fields[name] for name in selected_fields}, indent=indent
        )

    def json_documents(self) -> list[str]:
        documents = []
        for _ in range(12):
            objects = self.some(lambda: self.claim_text(self.pick([None, 2]))) or []
            documents += [
                self.pick(["", "\n"]).join(objects),
                f" [{', '.join(objects)}]\n",
            ]
        return documents + [text[:-3] for text in documents[:6]]


def write(data_dir: Path, seed: int = 7) -> None:
    generator = EdgeCaseTableGenerator(seed)
    for name in TABLES:
        add_rows(data_dir, name, getattr(generator, name)())
