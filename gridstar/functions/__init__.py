"""Column expressions: text cleaning, date parsing and key rendering."""
