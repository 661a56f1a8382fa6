"""Column expressions shared by the operators. All are built-in Spark SQL, so they
stay inside whole-stage code generation; none runs Python."""
