"""Programme KPIs (revenue, coverage and assortment) and their comparison against targets."""
