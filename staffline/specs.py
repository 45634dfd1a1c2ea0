"""Table schemas, column widths and catalog wiring of the HR star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DateType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EMPLOYEE_COLUMNS = [
    ("employee_id", S), ("name", S), ("birth_date", D), ("age", I), ("hire_date", D),
    ("phone", S), ("sex", S), ("contract", S), ("email", S), ("exam_date", D),
    ("marital_code", S), ("job_code", S), ("work_center_code", S), ("risk_code", S),
    ("insurer_code", S), ("nationality_code", S), ("pension_code", S), ("area_code", S),
    ("department_code", S),
]
EMPLOYEE = _schema(*EMPLOYEE_COLUMNS)
EMPLOYEE_NAMES = [n for n, _ in EMPLOYEE_COLUMNS]

CATALOG_CODES = _schema(("catalog", S), ("code", S), ("label", S), ("kind", S), ("area_code", S))

# The 17 fields of the intake form, in form order.
INTAKE_FIELDS = [
    "employee_id", "name", "hire_date", "exam_date", "phone", "email", "birth_date",
    "marital_code", "risk_code", "nationality_code", "sex", "contract", "pension_code",
    "work_center_code", "job_code", "insurer_code", "area_code",
]
INTAKE_RECORDS = _schema(("seq", L), ("submitted_at", TS), ("session_id", S),
                         *[(f, S) for f in INTAKE_FIELDS])

CHANGE_REQUESTS = _schema(("seq", L), ("ts", TS), ("session_id", S), ("action", S),
                          ("employee_id", S), ("name", S), ("hire_date", S))
LOGINS = _schema(("session_id", S), ("email", S), ("role", S), ("name", S), ("issued_at", TS))
REQUEST_LOG = _schema(("seq", L), ("ts", TS), ("client", S), ("session_id", S), ("email", S),
                      ("role", S), ("token_state", S), ("method", S), ("resource", S),
                      ("user_agent", S))
SUPPORT_TICKETS = _schema(("seq", L), ("ts", TS), ("form", S), ("name", S), ("email", S),
                          ("type", S), ("subject", S), ("body", S))
DUMP_LINES = _schema(("file", S), ("line_no", L), ("value", S))
APP_USERS = _schema(("email", S), ("role", S), ("name", S))
ROUTE_POLICY = _schema(("method", S), ("route", S), ("access", S), ("roles", T.ArrayType(S)))
PAGE_POLICY = _schema(("page", S), ("visibility", S))

SCHEMAS = {
    "employee": EMPLOYEE,
    "catalog_codes": CATALOG_CODES,
    "intake_records": INTAKE_RECORDS,
    "change_requests": CHANGE_REQUESTS,
    "logins": LOGINS,
    "request_log": REQUEST_LOG,
    "support_tickets": SUPPORT_TICKETS,
    "dump_lines": DUMP_LINES,
    "app_users": APP_USERS,
    "route_policy": ROUTE_POLICY,
    "page_policy": PAGE_POLICY,
}


@dataclass(frozen=True)
class Width:
    """A stored column's width, in characters or in UTF-8 bytes."""

    limit: int
    unit: str = "chars"  # or "bytes"


# Declared widths of the stored employee columns.
EMPLOYEE_WIDTHS = {
    "employee_id": Width(10), "name": Width(25), "phone": Width(10), "sex": Width(8),
    "contract": Width(10), "email": Width(25), "marital_code": Width(15), "job_code": Width(6),
    "work_center_code": Width(30), "risk_code": Width(30), "insurer_code": Width(30, "bytes"),
    "nationality_code": Width(30, "bytes"), "pension_code": Width(30), "area_code": Width(30),
}


@dataclass(frozen=True)
class Dimension:
    """How an employee code column joins a catalog, and what its label is called."""

    code_column: str
    catalog: str
    label_name: str


# The eight catalogs of the directory, in directory column order.
DIRECTORY_DIMENSIONS = [
    Dimension("marital_code", "marital", "marital_status"),
    Dimension("risk_code", "risk", "risk_level"),
    Dimension("nationality_code", "nationality", "nationality"),
    Dimension("pension_code", "pension", "pension_fund"),
    Dimension("work_center_code", "work_center", "work_center"),
    Dimension("job_code", "job", "job"),
    Dimension("insurer_code", "insurer", "insurer"),
    Dimension("area_code", "area", "area"),
]
DEPARTMENT = Dimension("department_code", "department", "department")

# Every employee code column with its catalog.
CODE_DIMENSIONS = DIRECTORY_DIMENSIONS + [DEPARTMENT]

# Placeholder labels of the reports.
NO_DEPARTMENT = "Sin departamento"
NO_DATA = "Sin dato"
DEFAULT_EMAIL = "sincorreo@empresa.com"

# Dump tables of the application: source table -> (catalog, code column, label column).
DUMP_CATALOG_TABLES = {
    "AREAS": ("area", "CODIGOAREAS", "NOMBRE"),
    "CARGO": ("job", "CODIGOCARGO", "NOMBRE"),
    "CT": ("work_center", "CODIGOCT", "NOMBRECT"),
    "EPS": ("insurer", "CODEPS", "NOMBREEPS"),
    "ESTADOCIVIL": ("marital", "CODIGOEC", "NOMBREEC"),
    "FP": ("pension", "CODIGOFP", "NOMBREFP"),
    "NAC": ("nationality", "CODIGONAC", "NOMBRENAC"),
    "NVR": ("risk", "CODIGONR", "NIVEL"),
    "DEPTO": ("department", "CODIGODPTO", "NOMBRE"),
}
DEPTO_KIND_COLUMN = "Adm-Ing"
DEPTO_AREA_COLUMN = "AREAS_CODIGOAREAS"

# Dump column of the employee table (PERSONA) for each employee column.
PERSONA_COLUMNS = {
    "employee_id": "CEDULAPER", "name": "NOMBREPER", "birth_date": "FECHAPER", "age": "EDADPER",
    "hire_date": "FECHAINGRESOPER", "phone": "TELEFONOPER", "sex": "SEXOPER",
    "contract": "CONTRATO20PER", "email": "CORREOPER", "exam_date": "EXAMENINGRESOPER",
    "marital_code": "ESTADOCIVIL_CODIGOEC", "job_code": "CARGO_CODIGOCARGO",
    "work_center_code": "CT_CODIGOCT", "risk_code": "NVR_CODIGONR", "insurer_code": "EPS_CODEPS",
    "nationality_code": "NAC_CODIGONAC", "pension_code": "FP_CODIGOFP",
    "area_code": "AREAS_CODIGOAREAS",
}
