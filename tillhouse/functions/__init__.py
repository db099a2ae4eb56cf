"""Column expressions that implement the warehouse's type conversions and business rules."""
