"""Workforce analytics on Spark: value creation, attrition risk, learning,
absence cost and role cost KPIs, plus a predictive layer built on MLlib."""
