"""Duty-roster analytics on Spark.

Volunteer teams publish one roster document per month: who holds each role
at every service, who stands by, notes and per-person shift counts. This
package loads those nested documents, validates them, keeps the current
revision of every team and month, flattens them into tables and computes
workloads, staffing-rule audits, replacements, histories and HTML reports,
all as DataFrame transformations that Spark plans and distributes.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
