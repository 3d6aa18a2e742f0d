"""Declarative table specifications.

One ``TableSpec`` describes an operational table once: the columns of its CSV
file in file order, the target column order, text limits, ``smallint``
columns, the primary key, the declared references and the typed table that
already holds its rows.  Every loader, check and warehouse build is driven by
these specs instead of repeating the schema in code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

INT = "int"
SMALLINT = "smallint"
TEXT = "text"
BOOL = "bool"
TIMESTAMP = "timestamp"

SPARK_TYPES = {
    INT: "int",
    SMALLINT: "smallint",
    TEXT: "string",
    BOOL: "boolean",
    TIMESTAMP: "timestamp_ntz",
}


@dataclass(frozen=True)
class Column:
    name: str
    kind: str
    limit: int | None = None


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    file_name: str
    columns: tuple[Column, ...]
    target_order: tuple[str, ...]
    key: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    not_null: tuple[str, ...] = ()
    typed_table: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def sql_name(self) -> str:
        """The table's name in SQL statements, quotes included where the database needs them."""
        return self.extra.get("sql_name", self.name)

    @property
    def header(self) -> str:
        return ",".join(c.name for c in self.columns)

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def target_columns(self) -> tuple[Column, ...]:
        return tuple(self.column(n) for n in self.target_order)

    @property
    def limits(self) -> dict[str, int]:
        return {c.name: c.limit for c in self.columns if c.limit is not None}

    @property
    def smallints(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns if c.kind == SMALLINT)


def _cols(*items: tuple) -> tuple[Column, ...]:
    return tuple(Column(*item) for item in items)


SCHOOL = TableSpec(
    name="school",
    file_name="school_table.csv",
    columns=_cols(("school_id", INT), ("location", TEXT, 256), ("name", TEXT, 50)),
    target_order=("school_id", "location", "name"),
    key=("school_id",),
    not_null=("school_id",),
    typed_table=None,
)

DEPARTMENT = TableSpec(
    name="Department",
    file_name="department.csv",
    columns=_cols(("department_id", INT), ("name", TEXT, 50), ("user_id", INT)),
    target_order=("department_id", "name", "user_id"),
    key=("department_id",),
    not_null=("department_id",),
    typed_table="departments",
)

USERS = TableSpec(
    name="users",
    file_name="users.csv",
    columns=_cols(
        ("user_id", INT),
        ("first_name", TEXT, 100),
        ("last_name", TEXT, 100),
        ("email", TEXT, 256),
        ("gender", TEXT, 1),
        ("biography", TEXT, 300),
        ("password", TEXT, 300),
        ("department_id", INT),
        ("is_employee", BOOL),
    ),
    target_order=(
        "user_id", "first_name", "last_name", "email", "gender",
        "biography", "password", "department_id", "is_employee",
    ),
    key=("user_id",),
    not_null=("user_id",),
    typed_table="people",
)

EMPLOYEE = TableSpec(
    name="Employee",
    extra={"sql_name": '"Employee"'},
    file_name="employees.csv",
    columns=_cols(
        ("user_id", INT),
        ("phone_number", TEXT, 20),
        ("title", TEXT, 255),
        ("role", TEXT, 1),
    ),
    target_order=("user_id", "phone_number", "title", "role"),
    typed_table="staff",
)

TEACHER = TableSpec(
    name="teacher",
    file_name="teacher.csv",
    columns=_cols(("user_id", INT), ("credentials", TEXT, 256)),
    target_order=("user_id", "credentials"),
    key=("user_id",),
    not_null=("user_id",),
    typed_table="teachers",
)

ROOM = TableSpec(
    name="room",
    file_name="room_table.csv",
    columns=_cols(
        ("room_id", SMALLINT),
        ("school_id", SMALLINT),
        ("floor", SMALLINT),
        ("door_number", SMALLINT),
        ("type", TEXT, 30),
    ),
    target_order=("room_id", "school_id", "floor", "door_number", "type"),
    key=("room_id",),
    references=(Reference("school_id", "school", "school_id"),),
    not_null=("room_id", "school_id", "floor", "door_number"),
    typed_table="rooms",
)

SESSION = TableSpec(
    name="session",
    file_name="session_table.csv",
    columns=_cols(
        ("session_id", INT),
        ("department_id", INT),
        ("title", TEXT, 50),
        ("description", TEXT, 300),
        ("type", TEXT),
        ("difficulty_level", TEXT, 25),
        ("keywords", TEXT, 256),
        ("start_time", TIMESTAMP),
        ("end_time", TIMESTAMP),
    ),
    # The file carries ``type`` before ``difficulty_level``; the table after ``keywords``.
    target_order=(
        "session_id", "department_id", "title", "description",
        "difficulty_level", "keywords", "type", "start_time", "end_time",
    ),
    key=("session_id",),
    references=(Reference("department_id", "Department", "department_id"),),
    not_null=("session_id", "department_id", "title"),
    typed_table="sessions",
)

TEACHER_RATING = TableSpec(
    name="teacher_rating",
    file_name="teacher_rating.csv",
    columns=_cols(("user_id", INT), ("teacher_id", INT), ("rating", SMALLINT)),
    target_order=("user_id", "teacher_id", "rating"),
    key=("user_id", "teacher_id"),
    references=(
        Reference("user_id", "users", "user_id"),
        Reference("teacher_id", "teacher", "user_id"),
    ),
    not_null=("user_id", "teacher_id", "rating"),
    typed_table="teacher_ratings",
)

SESSION_RATING = TableSpec(
    name="session_rating",
    file_name="session_rating.csv",
    columns=_cols(("session_id", INT), ("user_id", INT), ("rating", INT)),
    target_order=("session_id", "user_id", "rating"),
    key=("session_id", "user_id"),
    references=(
        Reference("session_id", "session", "session_id"),
        Reference("user_id", "users", "user_id"),
    ),
    not_null=("session_id", "user_id", "rating"),
    typed_table="session_ratings",
)

SESSION_REGISTRATION = TableSpec(
    name="session_registration",
    file_name="session_registration.csv",
    # The file carries ``room_id`` first; the table ``session_id`` first.
    columns=_cols(
        ("room_id", INT),
        ("session_id", INT),
        ("start_time", TIMESTAMP),
        ("end_time", TIMESTAMP),
    ),
    target_order=("session_id", "room_id", "start_time", "end_time"),
    key=("session_id", "room_id"),
    references=(
        Reference("session_id", "session", "session_id"),
        Reference("room_id", "room", "room_id"),
    ),
    not_null=("session_id", "room_id", "start_time", "end_time"),
    typed_table="session_bookings",
)

STUDENT_GRADES = TableSpec(
    name="student_grades",
    file_name="student_grades.csv",
    columns=_cols(("user_id", INT), ("session_id", INT), ("grade", SMALLINT)),
    target_order=("user_id", "session_id", "grade"),
    key=("user_id", "session_id"),
    references=(
        Reference("user_id", "users", "user_id"),
        Reference("session_id", "session", "session_id"),
    ),
    not_null=("user_id", "session_id", "grade"),
    typed_table="grades",
)

STUDENT_REGISTRATION = TableSpec(
    name="student_registration",
    file_name="student_registration.csv",
    columns=_cols(("user_id", INT), ("room_id", INT), ("datetime", TIMESTAMP)),
    target_order=("user_id", "room_id", "datetime"),
    key=("user_id", "room_id"),
    references=(
        Reference("user_id", "users", "user_id"),
        Reference("room_id", "room", "room_id"),
    ),
    not_null=("user_id", "room_id", "datetime"),
    typed_table="room_signups",
)

# Load order: parents before children, so that a child can see which parent
# rows of the same batch survived.
OPERATIONAL: tuple[TableSpec, ...] = (
    SCHOOL, DEPARTMENT, USERS, EMPLOYEE, TEACHER,
    ROOM, SESSION, TEACHER_RATING,
    SESSION_RATING, SESSION_REGISTRATION, STUDENT_GRADES, STUDENT_REGISTRATION,
)

LOAD_TIERS: tuple[tuple[TableSpec, ...], ...] = (
    (SCHOOL, DEPARTMENT, USERS, EMPLOYEE, TEACHER),
    (ROOM, SESSION, TEACHER_RATING),
    (SESSION_RATING, SESSION_REGISTRATION, STUDENT_GRADES, STUDENT_REGISTRATION),
)

BY_NAME: dict[str, TableSpec] = {s.name: s for s in OPERATIONAL}
BY_FILE: dict[str, TableSpec] = {s.file_name: s for s in OPERATIONAL}
BY_TYPED: dict[str, TableSpec] = {s.typed_table: s for s in OPERATIONAL if s.typed_table}

# The eleven typed tables, in the order reports list them.
TYPED_TABLES: tuple[str, ...] = (
    "rooms", "departments", "people", "staff", "teachers", "sessions",
    "session_bookings", "room_signups", "grades", "session_ratings", "teacher_ratings",
)


@dataclass(frozen=True)
class WarehouseSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    not_null: tuple[str, ...]

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.columns)


def _wh(name: str, cols: str, nullable: tuple[str, ...] = ()) -> WarehouseSpec:
    pairs = tuple(tuple(p.split()) for p in cols.split(","))
    names = tuple(n for n, _ in pairs)
    return WarehouseSpec(name, pairs, tuple(n for n in names if n not in nullable))


# Warehouse schemas; every column not listed as nullable is NOT NULL.
WAREHOUSE: tuple[WarehouseSpec, ...] = (
    _wh("user", "user_id bigint,first_name string,last_name string,email string,gender string,"
        "biography string,password string,status string", ("biography", "password")),
    _wh("worker", "user_id bigint,phone_number string,is_teacher boolean,is_organizer boolean",
        ("phone_number",)),
    _wh("organizer", "user_id bigint"),
    _wh("department", "department_id bigint,name string,organizer_id bigint"),
    _wh("teacher", "user_id bigint,title string,credentials string,department_id bigint",
        ("credentials",)),
    _wh("student", "user_id bigint,department_id bigint"),
    _wh("teacher_rating", "student_id bigint,teacher_id bigint,rating bigint"),
    _wh("session", "session_id bigint,department_id bigint,title string,description string,"
        "difficulty_level string,keywords string", ("description", "difficulty_level", "keywords")),
    _wh("student_grades", "student_id bigint,session_id bigint,grade bigint"),
    _wh("session_rating", "session_id bigint,student_id bigint,rating bigint"),
    _wh("school", "building_id bigint,location string,name string", ("location", "name")),
    _wh("room", "room_id bigint,school_id bigint,floor bigint,door_number bigint,type string", ("type",)),
    _wh("classroom", "classroom_id bigint,room_id bigint,capacity bigint"),
    _wh("student_registration", "student_id bigint,classroom_id bigint,datetime timestamp_ntz"),
    _wh("session_registration",
        "session_id bigint,classroom_id bigint,start_time timestamp_ntz,end_time timestamp_ntz"),
)

WAREHOUSE_BY_NAME: dict[str, WarehouseSpec] = {w.name: w for w in WAREHOUSE}
