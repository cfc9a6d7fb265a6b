"""Employee and department analytics over nested records.

Employees carry an array of managers, a map of tax deductions and an address
struct.  Departments are a small lookup, which Spark broadcasts by its measured
size, so that joins don't shuffle the employees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.operators.joins import cogroup
from orderyard.session import configure, new_folder, read_table

EMPLOYEE_SCHEMA = ("id bigint, name string, salary float, mgr array<string>,"
                   " tax map<string,float>,"
                   " address struct<street:string,city:string,state:string,"
                   "zip:int>, dept_id int, bday string")
EMPLOYEE_COLUMNS = ["id", "name", "salary", "mgr", "tax", "address",
                    "dept_id", "bday"]


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


# --------------------------------------------------------------------------
# Joins


def emp_dept_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paired with their department names."""
    configure(spark)
    emp = employees(spark, data_dir).select("id", "name", "dept_id")
    return emp.join(departments(spark, data_dir), "dept_id") \
        .select("id", "name", "dept_id", "dept_name")


def emp_dept_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee row with its department name or NULL."""
    configure(spark)
    emp = employees(spark, data_dir).select("id", "name", "dept_id")
    return emp.join(departments(spark, data_dir), "dept_id", "left") \
        .select("id", "name", "dept_id", "dept_name")


def right_join_departments(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Departments with their employees, keeping departments without any.

    Written as the matched pairs (employees joined to the
    departments) plus the departments whose id no employee carries.  The
    second part needs only the distinct department ids of the employees, so
    the employee side is never shuffled row by row.
    """
    matched = emp.select("id", "name", "dept_id").join(dept, "dept_id")
    used = emp.select("dept_id").where(F.col("dept_id").isNotNull()).distinct()
    empty = dept.join(used, "dept_id", "left_anti").select(
        F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("name"), "dept_id", "dept_name")
    return matched.select("id", "name", "dept_id", "dept_name") \
        .unionByName(empty)


def emp_dept_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """All departments with their employees."""
    configure(spark)
    return right_join_departments(employees(spark, data_dir),
                                  departments(spark, data_dir))


def emp_dept_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department id on either side: employee names and department
    names, each an ascending list, empty when absent."""
    configure(spark)
    return cogroup(employees(spark, data_dir), departments(spark, data_dir),
                   "dept_id", "name", "dept_name", "employees",
                   "departments")


def emp_without_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose department id is NULL or unknown (anti join)."""
    configure(spark)
    emp = employees(spark, data_dir).select("id", "name", "dept_id")
    return emp.join(departments(spark, data_dir), "dept_id", "left_anti") \
        .select("id", "name", "dept_id")


def emp_dept_name_contains(spark: SparkSession, data_dir: str,
                           needle: str = "IT") -> DataFrame:
    """Joined employees whose department name contains ``needle``
    (case-sensitive); the filter runs on the department side first."""
    configure(spark)
    dept = departments(spark, data_dir).where(
        F.col("dept_name").contains(needle))
    emp = employees(spark, data_dir).select("name", "dept_id")
    return emp.join(dept, "dept_id") \
        .select("name", "dept_name")


# --------------------------------------------------------------------------
# Aggregates and generators


def emp_salary_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary summed per id as double; repeated records add up."""
    configure(spark)
    return employees(spark, data_dir).groupBy("id").agg(
        F.sum(F.col("salary").cast("double")).alias("salary"))


def emp_count_by_mgr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows per whole manager array (NULL and [] are groups)."""
    configure(spark)
    return employees(spark, data_dir).groupBy("mgr").agg(
        F.count(F.lit(1)).alias("cnt"))


def emp_net_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """salary × (1 − federal deduction), in double, rounded half away from
    zero; NULL without a Federal entry."""
    configure(spark)
    emp = employees(spark, data_dir)
    net = F.col("salary").cast("double") * (
        F.lit(1.0) - F.col("tax").getItem("Federal").cast("double"))
    return emp.select("id", "name", F.round(net, 0).alias("net"))


def emp_explode_mgr(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per employee and listed manager, with its 0-based position."""
    configure(spark)
    return employees(spark, data_dir).select(
        "id", "name", F.posexplode("mgr").alias("pos", "manager"))


def emp_explode_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per employee and tax map entry."""
    configure(spark)
    return employees(spark, data_dir).select(
        "id", "name", F.explode("tax").alias("tax_key", "tax_value"))


def emp_missing_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose tax map is NULL (an empty map does not qualify)."""
    configure(spark)
    return employees(spark, data_dir).where(F.col("tax").isNull()) \
        .select("id", "name")


# --------------------------------------------------------------------------
# Zodiac sign as a SQL function

# Zodiac signs with the first month and day of each, in calendar order from
# January; Capricorn runs from December 22 into January.
ZODIAC_STARTS = [
    ("Capricorn", 12, 22),
    ("Aquarius", 1, 20),
    ("Pisces", 2, 19),
    ("Aries", 3, 21),
    ("Taurus", 4, 20),
    ("Gemini", 5, 21),
    ("Cancer", 6, 21),
    ("Leo", 7, 23),
    ("Virgo", 8, 23),
    ("Libra", 9, 23),
    ("Scorpio", 10, 23),
    ("Sagittarius", 11, 22),
]

ZODIAC_FUNCTION = "zodiac_sign"


def zodiac_sql_body(bday: str = "bday") -> str:
    """SQL expression: the sign of a ``M-d-yyyy`` birthday text or NULL.

    The text must be one or two digits of month and day and four of year,
    and a real calendar date; the sign follows from month*100 + day.
    """
    date = (f"CASE WHEN {bday} RLIKE '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$'"
            f" THEN try_to_date({bday}, 'M-d-yyyy') END")
    md = f"(month({date}) * 100 + day({date}))"
    ordered = sorted(ZODIAC_STARTS[1:], key=lambda s: (s[1], s[2]),
                     reverse=True)
    cases = " ".join(f"WHEN {md} >= {m * 100 + d} THEN '{sign}'"
                     for sign, m, d in [ZODIAC_STARTS[0]] + ordered)
    return f"CASE WHEN {date} IS NULL THEN NULL {cases} ELSE 'Capricorn' END"


def register_zodiac(spark: SparkSession,
                    name: str = ZODIAC_FUNCTION) -> str:
    """Register the zodiac sign as a temporary SQL function ``name(bday)``.

    It is a SQL function, so it runs as Spark expressions inside generated
    code rather than in Python.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(bday STRING)"
              f" RETURNS STRING RETURN {zodiac_sql_body('bday')}")
    return name


def emp_zodiac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's zodiac sign, computed by the registered SQL function."""
    configure(spark)
    fn = register_zodiac(spark)
    return employees(spark, data_dir).select(
        "id", "name", "bday", F.expr(f"{fn}(bday)").alias("sign"))


# --------------------------------------------------------------------------
# Nested delimited text

FIELD_SEP = "\u0001"
ITEM_SEP = "\u0002"
KEY_SEP = "\u0003"
NULL_TEXT = "\\N"


def _text(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(NULL_TEXT))


def nested_text_line(df: DataFrame) -> DataFrame:
    """Employees as one delimited line each.

    Fields are separated by \\x01; array items and struct fields by \\x02;
    map keys from values by \\x03; NULL is ``\\N``.  An empty array or map is
    an empty field, a NULL one is ``\\N``.
    """
    mgr = F.when(F.col("mgr").isNull(), F.lit(NULL_TEXT)).otherwise(
        F.array_join("mgr", ITEM_SEP, NULL_TEXT))
    entries = F.transform(F.map_entries("tax"), lambda e: F.concat(
        _text(e["key"]), F.lit(KEY_SEP), _text(e["value"])))
    tax = F.when(F.col("tax").isNull(), F.lit(NULL_TEXT)).otherwise(
        F.array_join(entries, ITEM_SEP))
    addr = F.when(F.col("address").isNull(), F.lit(NULL_TEXT)).otherwise(
        F.concat_ws(ITEM_SEP, *[_text(F.col(f"address.{f}"))
                                for f in ("street", "city", "state", "zip")]))
    return df.select(F.concat_ws(
        FIELD_SEP, _text(F.col("id")), _text(F.col("name")),
        _text(F.col("salary")), mgr, tax, addr, _text(F.col("dept_id")),
        _text(F.col("bday"))).alias("value"))


def _field(text: Column) -> Column:
    return F.when(text != F.lit(NULL_TEXT), text)


def parse_nested_text(lines: DataFrame) -> DataFrame:
    """Read nested delimited employee lines back into typed columns."""
    parts = F.split(F.col("value"), FIELD_SEP, -1)

    def part(i: int) -> Column:
        return _field(F.get(parts, i))

    mgr_text = part(3)
    mgr = F.when(mgr_text == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(mgr_text, ITEM_SEP, -1), _field))
    tax_text = part(4)
    pairs = F.transform(F.split(tax_text, ITEM_SEP, -1),
                        lambda s: F.split(s, KEY_SEP, 2))
    tax = F.when(tax_text == "", F.create_map().cast("map<string,float>")) \
        .otherwise(F.map_from_entries(F.transform(pairs, lambda p: F.struct(
            _field(F.get(p, 0)).alias("key"),
            _field(F.get(p, 1)).cast("float").alias("value")))))
    addr_text = part(5)
    addr_parts = F.split(addr_text, ITEM_SEP, -1)
    address = F.when(addr_text.isNotNull(), F.struct(
        _field(F.get(addr_parts, 0)).alias("street"),
        _field(F.get(addr_parts, 1)).alias("city"),
        _field(F.get(addr_parts, 2)).alias("state"),
        _field(F.get(addr_parts, 3)).cast("int").alias("zip")))
    return lines.select(
        part(0).cast("bigint").alias("id"), part(1).alias("name"),
        part(2).cast("float").alias("salary"), mgr.alias("mgr"),
        tax.alias("tax"), address.alias("address"),
        part(6).cast("int").alias("dept_id"), part(7).alias("bday"))


def emp_nested_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees written as nested delimited text and read back typed."""
    configure(spark)
    out = new_folder(spark, "emp_nested_text")
    nested_text_line(employees(spark, data_dir)).write.mode("overwrite") \
        .option("lineSep", "\n").text(out)
    return parse_nested_text(spark.read.option("lineSep", "\n").text(out))


# --------------------------------------------------------------------------
# JSON with an inferred schema

# Columns of the JSON load with the types inference gives them; a column
# absent from every record reads as NULL of this type.
JSON_COLUMNS = {
    "address": "struct<city:string,state:string,street:string,zip:bigint>",
    "bday": "string",
    "dept_id": "bigint",
    "id": "bigint",
    "mgr": "array<string>",
    "name": "string",
    "salary": "double",
    "tax": "struct<Federal:double,Insurance:double,State:double>",
}


def emp_json_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees written as JSON lines and loaded with an inferred schema.

    Floats are widened to double before writing so that the text holds the
    exact stored value; NULL fields are omitted from the JSON and read back
    as NULL.
    """
    configure(spark)
    emp = employees(spark, data_dir)
    widened = emp.select(
        "address", "bday", "dept_id", "id", "mgr", "name",
        F.col("salary").cast("double").alias("salary"),
        F.transform_values("tax", lambda k, v: v.cast("double")).alias("tax"))
    out = new_folder(spark, "emp_json")
    widened.write.mode("overwrite").json(out)
    loaded = spark.read.json(out)
    return loaded.select(*[c if c in loaded.columns
                           else F.lit(None).cast(t).alias(c)
                           for c, t in JSON_COLUMNS.items()])


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs above.

EMPLOYEES_SQL = """
SELECT id, name, salary, mgr, tax, address, dept_id, bday FROM employees"""

EMP_DEPT_INNER_JOIN_SQL = """
SELECT e.id, e.name, e.dept_id, d.dept_name
FROM employees e JOIN departments d ON d.dept_id = e.dept_id"""

EMP_DEPT_LEFT_JOIN_SQL = """
SELECT e.id, e.name, e.dept_id, d.dept_name
FROM employees e LEFT JOIN departments d ON d.dept_id = e.dept_id"""

EMP_DEPT_RIGHT_JOIN_SQL = """
SELECT e.id, e.name, d.dept_id, d.dept_name
FROM employees e RIGHT JOIN departments d ON d.dept_id = e.dept_id"""

EMP_DEPT_COGROUP_SQL = """
WITH e AS (SELECT dept_id, list_sort(list(name)) AS names
           FROM employees GROUP BY dept_id),
     d AS (SELECT dept_id, list_sort(list(dept_name)) AS names
           FROM departments GROUP BY dept_id)
SELECT coalesce(e.dept_id, d.dept_id) AS dept_id,
       coalesce(e.names, []) AS employees,
       coalesce(d.names, []) AS departments
FROM e FULL JOIN d ON e.dept_id IS NOT DISTINCT FROM d.dept_id"""

EMP_WITHOUT_DEPT_SQL = """
SELECT id, name, dept_id FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = e.dept_id)"""

EMP_DEPT_NAME_CONTAINS_SQL = """
SELECT e.name, d.dept_name
FROM employees e JOIN departments d ON d.dept_id = e.dept_id
WHERE contains(d.dept_name, 'IT')"""

EMP_SALARY_BY_ID_SQL = """
SELECT id, sum(CAST(salary AS DOUBLE)) AS salary FROM employees GROUP BY id"""

EMP_COUNT_BY_MGR_SQL = """
SELECT mgr, count(*) AS cnt FROM employees GROUP BY mgr"""

EMP_NET_SALARY_SQL = """
SELECT id, name,
       round(CAST(salary AS DOUBLE)
             * (1 - CAST(map_extract_value(tax, 'Federal') AS DOUBLE)), 0)
         AS net
FROM employees"""

EMP_EXPLODE_MGR_SQL = """
SELECT id, name, CAST(unnest(range(len(mgr))) AS INTEGER) AS pos,
       unnest(mgr) AS manager
FROM employees WHERE len(mgr) > 0"""

EMP_EXPLODE_TAX_SQL = """
SELECT id, name, unnest(map_keys(tax)) AS tax_key,
       unnest(map_values(tax)) AS tax_value
FROM employees WHERE tax IS NOT NULL"""

EMP_MISSING_TAX_SQL = """
SELECT id, name FROM employees WHERE tax IS NULL"""


def _zodiac_case_sql() -> str:
    date = ("CASE WHEN regexp_full_match(bday, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')"
            " THEN try_strptime(bday, '%m-%d-%Y') END")
    md = f"(month({date}) * 100 + day({date}))"
    ordered = sorted(ZODIAC_STARTS[1:], key=lambda s: (s[1], s[2]),
                     reverse=True)
    cases = " ".join(f"WHEN {md} >= {m * 100 + d} THEN '{sign}'"
                     for sign, m, d in [ZODIAC_STARTS[0]] + ordered)
    return f"CASE WHEN {date} IS NULL THEN NULL {cases} ELSE 'Capricorn' END"


EMP_ZODIAC_SQL = f"""
SELECT id, name, bday, {_zodiac_case_sql()} AS sign FROM employees"""

# Employees as loaded from JSON with an inferred schema: integers widen to
# bigint, floats to double, the tax map becomes a struct of its keys.
EMPLOYEES_FROM_JSON_SQL = """
SELECT CASE WHEN address IS NULL THEN NULL ELSE
         {'city': address.city, 'state': address.state,
          'street': address.street, 'zip': CAST(address.zip AS BIGINT)} END
         AS address,
       bday, CAST(dept_id AS BIGINT) AS dept_id, id, mgr, name,
       CAST(salary AS DOUBLE) AS salary,
       CASE WHEN tax IS NULL THEN NULL ELSE
         {'Federal': CAST(map_extract_value(tax, 'Federal') AS DOUBLE),
          'Insurance': CAST(map_extract_value(tax, 'Insurance') AS DOUBLE),
          'State': CAST(map_extract_value(tax, 'State') AS DOUBLE)} END AS tax
FROM employees"""
