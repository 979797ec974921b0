"""HR reports over employees, departments, jobs and locations.

The functions take the four tables as DataFrames with these columns:
employees(employee_id, department_id, job_id, manager_id, salary),
departments(department_id, department_name, manager_id), jobs(job_id, job_title),
locations(location_id, city). Reports group by names, so namesake departments or jobs merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import MONEY


def avg_salary_by_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Mean salary per department name, rounded half-up to one decimal."""
    return (employees.join(departments.select("department_id", "department_name"), "department_id")
            .groupBy("department_name")
            .agg(F.round(F.avg(F.col("salary").cast(MONEY)), 1).alias("avg_salary")))


def headcount_by_job(employees: DataFrame, jobs: DataFrame) -> DataFrame:
    """Employees per job title, largest first (then title)."""
    return (jobs.join(employees.select("job_id", "employee_id"), "job_id").groupBy("job_title")
            .agg(F.count("employee_id").alias("count_e")).orderBy(F.col("count_e").desc(), "job_title"))


def payroll_by_city(employees: DataFrame, locations: DataFrame) -> DataFrame:
    """Exact salary total per location city."""
    return (locations.join(employees.select("location_id", "salary"), "location_id").groupBy("city")
            .agg(F.sum(F.col("salary").cast(MONEY)).alias("sum_salary")))


def avg_salary_in_band(employees: DataFrame, departments: DataFrame, low: float | None = 3000,
                       high: float | None = 12000) -> DataFrame:
    """Mean salary per department name, employees joined to departments on the manager id,
    kept when the mean lies inside the inclusive band (no band when either end is None)."""
    joined = employees.select("manager_id", "salary").join(
        departments.select("manager_id", "department_name"), "manager_id")
    out = joined.groupBy("department_name").agg(F.avg(F.col("salary").cast(MONEY)).alias("avg_salary"))
    if low is not None and high is not None:
        out = out.where(F.col("avg_salary").between(low, high))
    return out


def max_salary_by_payroll_band(employees: DataFrame, jobs: DataFrame, low: float | None = 7000,
                               high: float | None = 20000) -> DataFrame:
    """Top salary per job title, kept when the title's total payroll lies inside the band."""
    out = (employees.join(jobs, "job_id").groupBy("job_title")
           .agg(F.max("salary").alias("max_salary"), F.sum(F.col("salary").cast(MONEY)).alias("_total")))
    if low is not None and high is not None:
        out = out.where(F.col("_total").between(low, high))
    return out.drop("_total")


def backfill_location(employees: DataFrame) -> DataFrame:
    """Add ``location_id`` filled with the department id divided by ten (integer division)."""
    return employees.withColumn("location_id", F.expr("department_id div 10").cast("int"))


def register_departments_above(spark: SparkSession, departments: DataFrame, view: str = "departments") -> None:
    """Register ``departments_above(n)``: a SQL table function returning departments with id above n."""
    departments.createOrReplaceTempView(view)
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION departments_above(id_dept INT)
                  RETURNS TABLE (department_id INT, department_name STRING, manager_id INT)
                  RETURN SELECT department_id, department_name, manager_id FROM {view}
                  WHERE department_id > id_dept""")


def departments_above(spark: SparkSession, departments: DataFrame, above: int) -> DataFrame:
    register_departments_above(spark, departments)
    return spark.sql(f"SELECT * FROM departments_above({int(above)})")
