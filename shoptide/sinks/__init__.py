"""Writers: serving tables, keyed fact tables and dimension stores."""
