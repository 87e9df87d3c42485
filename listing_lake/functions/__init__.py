"""Column rules: Column -> Column functions used by the operators."""
