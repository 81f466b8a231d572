"""Views and reports, each a function from a :class:`shoplens.Shop` to a lazy DataFrame."""
