SELECT dic_code, dic_name FROM dictionary
