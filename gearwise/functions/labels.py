"""Labelling rules used by the dimensions, facts and reports.

Each rule is a first-match ``CASE``: the first condition that holds wins and a
null input falls through to the last label.  Rules that look alike differ in
their thresholds or labels on purpose; each report keeps its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gearwise.functions.columns import col


def _steps(value: Column, steps: list[tuple[str, object, str]], default: str) -> Column:
    """Chain ``when`` clauses: each step is (operator, threshold, label)."""
    ops = {
        ">=": lambda v, t: v >= t, ">": lambda v, t: v > t,
        "<=": lambda v, t: v <= t, "<": lambda v, t: v < t, "=": lambda v, t: v == t,
    }
    expr = None
    for op, threshold, label in steps:
        cond = ops[op](value, F.lit(threshold))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


# Recency of the last order, in days.
def customer_segment(days: str | Column) -> Column:
    return _steps(col(days), [("<=", 30, "Active"), ("<=", 90, "Recent"),
                              ("<=", 180, "At Risk")], "Lost")


def retention_status(days: str | Column) -> Column:
    return _steps(col(days), [("<=", 30, "Active"), ("<=", 90, "Recent"),
                              ("<=", 180, "At Risk")], "Churned")


# Stock level labels: three different scales are in use.
def low_stock_status(stock: str | Column) -> Column:
    return _steps(col(stock), [("=", 0, "Out of Stock"), ("<=", 5, "Critical"),
                               ("<=", 10, "Low")], "Normal")


def alert_stock_status(stock: str | Column) -> Column:
    return _steps(col(stock), [("=", 0, "Out of Stock"), ("<=", 5, "Critical"),
                               ("<=", 15, "Low")], "Normal")


def inventory_stock_status(stock: str | Column) -> Column:
    return _steps(col(stock), [("=", 0, "Out of Stock"), ("<=", 5, "Critical"),
                               ("<=", 15, "Low"), ("<=", 50, "Normal")], "High")


def _coverage_rule(stock: Column, coverage: Column, labels: list[str],
                   with_critical: bool) -> Column:
    expr = F.when(stock == 0, labels[0])
    i = 1
    if with_critical:
        expr = expr.when(stock <= 2, labels[1])
        i = 2
    expr = expr.when(coverage < 1, labels[i]).when(coverage > 6, labels[i + 1])
    return expr.otherwise(labels[i + 2])


#: Labels of ``stock_optimization_status``, the most urgent first.
STOCK_URGENCY = ["Out of Stock", "Critical Stock", "Low Stock", "Overstocked", "Optimal Stock"]


def stock_optimization_status(stock: str | Column, coverage: str | Column) -> Column:
    return _coverage_rule(col(stock), col(coverage), STOCK_URGENCY, True)


def revenue_impact(stock: str | Column, coverage: str | Column) -> Column:
    return _coverage_rule(col(stock), col(coverage),
                          ["Lost Sales", "Stockout Risk", "Capital Tied Up",
                           "Revenue Optimized"], False)


def stock_recommendation(stock: str | Column, coverage: str | Column) -> Column:
    return _coverage_rule(col(stock), col(coverage),
                          ["Urgent Restock", "Restock Soon", "Increase Stock", "Reduce Stock",
                           "Maintain Current Level"], True)


def fulfillment_status(order_date: str | Column, required: str | Column,
                       shipped: str | Column, overdue_before: Column) -> Column:
    """Shipping outcome of one order; ``overdue_before`` is as_of minus 7 days."""
    shipped_c, required_c = col(shipped), col(required)
    return (F.when(shipped_c.isNull() & (col(order_date) < overdue_before), "Overdue")
            .when(shipped_c.isNull(), "Pending")
            .when(shipped_c <= required_c, "On Time")
            .when(shipped_c > required_c, "Late")
            .otherwise("Unknown"))


def performance_tier(revenue: str | Column) -> Column:
    return _steps(col(revenue), [(">=", 50000, "Top Performer"), (">=", 30000, "High Performer"),
                                 (">=", 15000, "Good Performer"),
                                 (">=", 5000, "Average Performer")], "Low Performer")


# Sales regions by two-letter state code, compared as exact text.
REGION_STATES = {
    "West Coast": ["CA", "WA", "OR", "NV", "AZ"],
    "South": ["TX", "FL", "GA", "NC", "SC"],
    "Northeast": ["NY", "NJ", "PA", "MA", "CT"],
    "Midwest": ["IL", "MI", "OH", "WI", "MN"],
}


def region(state: str | Column) -> Column:
    s = col(state)
    expr = None
    for name, states in REGION_STATES.items():
        cond = s.isin(states)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("Other")


def price_tier(price: str | Column) -> Column:
    """Four catalogue price tiers of the product dimension and sales summary."""
    return _steps(col(price), [(">=", 5000, "Premium"), (">=", 2000, "High"),
                               (">=", 500, "Medium")], "Entry")


def growth_price_tier(price: str | Column) -> Column:
    """Five catalogue price tiers of the category growth report."""
    return _steps(col(price), [(">=", 5000, "Premium"), (">=", 2000, "High-End"),
                               (">=", 1000, "Mid-Range"), (">=", 500, "Entry-Level")], "Budget")


# Category groups by case-sensitive containment in the category name.
CATEGORY_GROUPS = [
    ("Mountain", "Mountain Bikes"),
    ("Road", "Road Bikes"),
    ("Electric", "Electric Bikes"),
    ("Children", "Kids Bikes"),
    ("Comfort", "Comfort Bikes"),
]


def product_category_group(category_name: str | Column) -> Column:
    name = col(category_name)
    expr = None
    for needle, label in CATEGORY_GROUPS:
        cond = name.contains(needle)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Accessories")


def product_age_category(model_year: str | Column) -> Column:
    return _steps(col(model_year), [(">=", 2023, "New"), (">=", 2020, "Recent")], "Legacy")


def store_type(store_name: str | Column) -> Column:
    name = col(store_name)
    return (F.when(name.contains("Main") | name.contains("Central"), "Flagship")
            .when(name.contains("Branch"), "Branch")
            .otherwise("Standard"))


def is_weekend(day_of_week: str | Column) -> Column:
    return F.when(col(day_of_week).isin(6, 7), 1).otherwise(0)


def day_type(day_of_week: str | Column) -> Column:
    return F.when(col(day_of_week).isin(6, 7), "Weekend").otherwise("Weekday")


def season(month: str | Column) -> Column:
    m = col(month)
    return (F.when(m.isin(12, 1, 2), "Winter").when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer").otherwise("Fall"))


def fiscal_quarter(month: str | Column) -> Column:
    """February appears in two lists of the calendar rule; the first (Q4) wins."""
    m = col(month)
    return (F.when(m.isin(11, 12, 1, 2), "Q4").when(m.isin(2, 3, 4), "Q1")
            .when(m.isin(5, 6, 7), "Q2").otherwise("Q3"))


def growth_category(growth_pct: str | Column) -> Column:
    return _steps(col(growth_pct), [(">=", 20, "Strong Growth"), (">=", 10, "Good Growth"),
                                    (">=", 0, "Stable"), (">=", -10, "Declining")],
                  "Strong Decline")


def revenue_category(revenue: str | Column) -> Column:
    return _steps(col(revenue), [(">=", 50000, "High Revenue"), (">=", 20000, "Medium Revenue"),
                                 (">=", 5000, "Low Revenue")], "Very Low Revenue")


def category_importance(share: str | Column) -> Column:
    return _steps(col(share), [(">=", 30, "Top Category"), (">=", 15, "Major Category"),
                               (">=", 5, "Medium Category")], "Minor Category")


def price_segment(avg_price: str | Column) -> Column:
    return _steps(col(avg_price), [(">=", 2000, "Premium Category"),
                                   (">=", 1000, "High-End Category"),
                                   (">=", 500, "Mid-Range Category")], "Entry-Level Category")


def cross_sell_potential(units_per_order: str | Column) -> Column:
    return _steps(col(units_per_order), [(">=", 2, "High Cross-Sell"),
                                         (">=", 1.5, "Medium Cross-Sell")], "Low Cross-Sell")


def margin_category(amount: str | Column) -> Column:
    """Applied to the estimated profit amount, as the profitability fact defines it."""
    return _steps(col(amount), [(">=", 40, "High Margin"), (">=", 30, "Good Margin"),
                                (">=", 20, "Medium Margin")], "Low Margin")


def sales_performance_category(units: str | Column) -> Column:
    return _steps(col(units), [(">=", 100, "Best Seller"), (">=", 50, "Good Seller"),
                               (">=", 10, "Average Seller")], "Slow Seller")


def action_priority(stock: str | Column) -> Column:
    return _steps(col(stock), [("=", 0, "Immediate Action Required"), ("<=", 5, "Urgent Restock"),
                               ("<=", 15, "Restock Soon")], "Monitor")


def stock_value_category(value: str | Column) -> Column:
    return _steps(col(value), [(">=", 10000, "High Value Stock"),
                               (">=", 5000, "Medium Value Stock"),
                               (">=", 1000, "Low Value Stock")], "Very Low Value Stock")


def product_velocity_category(stock: str | Column) -> Column:
    """Labelled from the stock level, as the stock alert fact defines it."""
    return _steps(col(stock), [(">=", 20, "Fast Moving"), (">=", 10, "Medium Moving"),
                               (">=", 5, "Slow Moving")], "Very Slow Moving")


def fulfillment_performance(status: str | Column) -> Column:
    s = col(status)
    return (F.when(s == "On Time", "Excellent").when(s == "Late", "Needs Improvement")
            .when(s == "Overdue", "Critical").otherwise("Pending"))


def staff_performance_category(tier: str | Column) -> Column:
    t = col(tier)
    return (F.when(t == "Top Performer", "High Performer")
            .when(t == "High Performer", "Good Performer")
            .when(t.isin("Good Performer", "Average Performer"), "Average Performer")
            .otherwise("Low Performer"))


def shipping_speed_category(days: str | Column) -> Column:
    return _steps(col(days), [("<=", 1, "Very Fast"), ("<=", 3, "Fast"), ("<=", 7, "Normal")],
                  "Slow")


def customer_value_tier(segment: str | Column, value: str | Column) -> Column:
    s, v = col(segment), col(value)
    return (F.when((s == "Champion") & (v >= 10000), "VIP")
            .when(s.isin("Champion", "Loyal") & (v >= 5000), "High Value")
            .when(s.isin("Champion", "Loyal", "Potential") & (v >= 1000), "Medium Value")
            .otherwise("Low Value"))


def inventory_action_priority(stock: str | Column) -> Column:
    s = col(stock)
    return F.when((s == 0) | (s <= 5), "Action Required").otherwise("Optimal")


def stock_value_tier(value: str | Column) -> Column:
    return _steps(col(value), [(">=", 50000, "High Value"), (">=", 10000, "Medium Value")],
                  "Low Value")
