"""Column expressions that use only Spark built-ins and are independent of session time zone and ANSI mode."""
