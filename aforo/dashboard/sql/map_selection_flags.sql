-- Every feature under every selection.
SELECT selection, file_name, feature_no, nombre,
       wanted != '' AND wanted = name_key AS selected, wanted != '' AND wanted != name_key AS dimmed
FROM keyed_selections JOIN keyed_features ON true
