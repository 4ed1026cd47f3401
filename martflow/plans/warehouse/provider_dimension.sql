SELECT id_streaming, nome_streaming, valor_streaming FROM providers
