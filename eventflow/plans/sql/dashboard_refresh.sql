-- Data of every dashboard panel.
WITH ${include:_current},
${include:_panels}
