"""Generic DataFrame transformations that work on any table.

All operators follow these conventions:

* A value is *missing* if it is null, or NaN in a float column. Outputs use null, never NaN.
* Aggregates skip missing values, and rows with a missing grouping key are excluded from groups.
* Missing values sort last in both ascending and descending order.
* Undefined operations, such as division by zero, return null instead of raising an error.
* Some operators evaluate their input more than once, so the input must be deterministic.
"""
