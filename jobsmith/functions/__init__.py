"""Column -> Column functions: posting field rules, text helpers and HTML extraction."""
