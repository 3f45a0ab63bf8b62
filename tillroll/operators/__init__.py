"""DataFrame -> DataFrame operators over the panel, ``store_week`` and the weekly series."""
